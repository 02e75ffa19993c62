"""Generate training data for an unlabelled corpus by injecting synthetic values into its prose.

PII values are injected alongside similar-looking hard negatives. Some formats are PII only after a
cue word, such as a date after "born"; these are also injected without that cue as negatives.
"""

import string
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract, xxhash64

from tiermart.llm.batches import make_text_udf
from tiermart.llm.corpus import bounded_sample, text_or_empty
from tiermart.llm.pii.candidates import CUES, NON_PII_CUES, KEY_PREFIXES, iban_remainder
from tiermart.llm.pii.certain import KINDS, Span, is_card

# Placeholders for the formats below. Each is replaced with a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "~": "01",
    "&": "0123456789abcdef",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}
# Formats that are PII regardless of context.
_STANDALONE_PII_FORMATS = {
    "email": (
        "?????[at]??????[dot]???",
        "????.????? (at) ?????.??",
        "?????## at ?????? dot ???",
        "?????? @ ???????.???",
        "??é???@??????.??",
        "????? [at] ???? [dot] ?? [dot] ??",
    ),
    "ip": (
        "2&&&:&&&&:&&&:&&&&:&&&&:&&:&&&&:&&&&",
        "2&&&:&&&::&&&&:&&",
        "fe80::&&&&:&&&&:&&&:&&&&",
        "1##.%#.1##.%#",
        "%#.1##.2~#.1##",
        "2~#.1##.%.%#",
    ),
    "card": (
        "4###.####.####.####",
        "4###############",
        "5### #### #### ####",
        "3### ###### #####",
    ),
    "phone": (
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "1-%##-%##-####",
        "+1 (%##) %##-####",
        "0%# #### ####",
        "0%### ######",
        "0% ## ## ## ##",
        "0%#/#######",
        "00%# %## #######",
        "+%# %## ### ###",
    ),
    "national_id": ("###-##-####",),
    "iban": (
        "DE00" + "#" * 18,
        "GB00 ^^^^ #### #### #### ##",
        "ES00 #### #### #### #### ####",
    ),
    "secret": tuple(
        prefix + suffix for prefix in KEY_PREFIXES for suffix in ("^" * 16, "*" * 34)
    ),
}
# Formats that are PII only after a cue word.
_CONTEXTUAL_PII_FORMATS = {
    "phone": ("%#########", "%##-####", "%## ### ###", "0##########"),
    "national_id": ("#########", "### ## ####"),
    "birth_date": ("19##-0%-1#", "1#/0%/19##", "%.%.20~#"),
    "secret": (
        "&" * 18,
        "&" * 32,
        "&" * 40,
        "*" * 10,
        "*" * 24,
        "*" * 44,
        "??????##",
        "????!#**",
    ),
}
# Hard negatives: versions, amounts, ISBNs, times, ranges, tables, codes, URLs and plain words.
_NON_PII_FORMATS = (
    "#.##.####.#####",
    "#.#.#.#.##",
    "% ### ### ###",
    "%##.###.###.###",
    "%####.##",
    "978-#-###-#####-#",
    "1#:%#:##",
    "19##-20##",
    "%##-%###",
    "20##-0%-1# 1#:##",
    "## ## ### # ## #### ## ###",
    "19## 19## 20## 20##",
    "#.## #.## ##.# #.###",
    "%#.######, -%#.######",
    "1############",
    "(19##) %##-%##",
    "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
    "AB##^^^^^^^^^^^^",
    "???::???",
    "https://??????.???/????/?????-????-##",
    "????: ????????",
    "?????=???????",
    "?????_??????_????????",
    "????? at ??????.The",
    "INTERNATIONALISATION",
    "COUNTERREVOLUTIONS!!",
    "????????-?????-????????",
)
_CUE_SEPARATORS = (" ", " ", ": ", "=", " = ", " is ", " no. ", ' = "', ': "')
_PROSE = r"(?m)^[\p{L} .,]{20,300}$"


def _fill_random_format(rng: Random, formats: tuple[str, ...]) -> str:
    return "".join(
        rng.choice(_ALPHABETS.get(char, char)) for char in rng.choice(formats)
    )


def _with_check_digits(kind: str, value: str, right: bool) -> str:
    if kind == "card":
        return next(v for d in string.digits if is_card(v := value[:-1] + d) == right)
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value) - (not right):02}{value[4:]}"
    return value


def _generate_value(rng: Random) -> tuple[str | None, str, str | None]:
    """Return a random (cue, value, kind). The cue is optional, and kind is None for non-PII."""
    kind, draw = rng.choice(KINDS), rng.random()
    non_pii_cue = rng.choice(NON_PII_CUES) if rng.random() < 0.5 else None
    if draw < 0.25:
        return non_pii_cue, _fill_random_format(rng, _NON_PII_FORMATS), None
    if kind in _CONTEXTUAL_PII_FORMATS and (
        draw < 0.7 or kind not in _STANDALONE_PII_FORMATS
    ):
        value = _fill_random_format(rng, _CONTEXTUAL_PII_FORMATS[kind])
        positive_example = rng.choice(CUES[kind]), value, kind
        return rng.choice([positive_example, (non_pii_cue, value, None)])
    value = _fill_random_format(rng, _STANDALONE_PII_FORMATS[kind])
    if kind in ("card", "iban") and draw < 0.5:
        return non_pii_cue, _with_check_digits(kind, value, right=False), None
    cue = rng.choice(CUES[kind]) if rng.random() < 0.4 else None
    return cue, _with_check_digits(kind, value, right=True), kind


def inject_synthetic_pii(prose: str, seed: str) -> tuple[str, list[Span]]:
    """Insert synthetic values between words, some adjacent, and return the text and PII spans."""
    rng, words = Random(seed), prose.split()
    positions = [rng.randint(0, len(words)) for _ in range(2)]
    positions.append(rng.choice(positions))
    text, spans = "", []
    for position, word in enumerate([*words, ""]):
        for _ in range(positions.count(position)):
            cue, value, kind = _generate_value(rng)
            prefix = cue + rng.choice(_CUE_SEPARATORS) if cue else ""
            if kind:
                spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
            suffix = '"' if prefix.endswith('"') else rng.choice(("", "", "", ",", "."))
            text += f"{prefix}{value}{suffix} "
        text += f"{word} "
    return text.rstrip(), spans


def generate_synthetic_examples(
    docs: DataFrame, num_examples: int = 3_000
) -> DataFrame:
    """Generate `num_examples` rows of `text` and `spans` from plain prose lines in the corpus.

    Lines come from a deterministic sample of `num_examples` documents and are reused if there are
    too few. If there are none, the synthetic values appear without surrounding prose.
    """
    lines_df = docs.select(
        "doc_id", regexp_extract(text_or_empty(), _PROSE, 0).alias("line")
    )
    sample_df = bounded_sample(lines_df, xxhash64("doc_id"), num_examples, docs.count())
    prose = sorted({row.line for row in sample_df.collect()} - {""}) or [""]
    inject_pii_udf = make_text_udf(
        lambda seeds: [
            inject_synthetic_pii(prose[int(seed) % len(prose)], seed.decode())
            for seed in seeds
        ],
        "struct<text: string, spans: array<struct<kind: string, start: long, end: long>>>",
    )
    seeds_df = docs.sparkSession.range(num_examples, numPartitions=1)
    return seeds_df.select(
        inject_pii_udf(col("id").cast("string")).alias("example")
    ).select("example.*")
