SELECT * FROM page_records
