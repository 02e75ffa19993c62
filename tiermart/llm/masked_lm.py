"""Score documents by masked pseudo-log-likelihood (Salazar et al., 2020).

Each word is masked in turn and predicted from its left and right context. A document's score is
the sum of these log-probabilities. The model is fitted on the full corpus: all words are counted,
and training makes one pass over the documents, averaging parameters across shards (McDonald
et al., 2010).

The most frequent words have dedicated output classes. Rarer words share a class and split its
probability in proportion to their counts; singletons and unseen words share the last class equally.
Every task holds the most frequent words in memory, and a join supplies each shard with the counts
of its remaining words, so the in-memory vocabulary size does not affect scores. Tokenization splits
on ASCII whitespace and preserves case and punctuation, which are strong signals of text quality.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    desc,
    exp,
    floor,
    posexplode,
    shiftright,
    struct,
    try_divide,
)

from tiermart.llm.batches import iter_text_chunks
from tiermart.llm.corpus import (
    count_shards,
    repartition_into_shards,
    text_or_empty,
    with_sampling_hash,
)
from tiermart.llm.hashing import hash_words, find_runs
from tiermart.llm.learners.window_network import INPUTS, OUTPUTS, RADIUS, WindowNetwork
from tiermart.storage.scratch import pin, release_checkpoints

_DEDICATED_OUTPUTS = OUTPUTS // 2
_PADDING_INPUT = INPUTS - 1
_DEDICATED_INPUTS = _PADDING_INPUT - OUTPUTS
_CONTEXT_OFFSETS = np.array([offset for offset in range(-RADIUS, RADIUS + 1) if offset])
_BATCH_TOKENS = 2048
_COUNT_CHUNK_BYTES = 8 << 20
_SCORE_CHUNK_BYTES = 32 << 20


def _words(text: bytes) -> np.ndarray:
    return hash_words(text.split()).view(np.int64)


class Tokens(NamedTuple):
    """Tokenized texts: word frequency `ranks` and positions (`places`) in the padded `inputs`."""

    ranks: np.ndarray
    documents: np.ndarray
    places: np.ndarray
    inputs: np.ndarray

    def windows(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return the context window of each selected token, excluding the token itself."""
        positions = self.places[indices]
        return np.stack(
            [self.inputs.take(positions + offset) for offset in _CONTEXT_OFFSETS],
            axis=1,
        )


class Vocabulary(NamedTuple):
    """In-memory `words`, most frequent first, and an optional DataFrame of `rare` words.

    `outputs` and `log_shares` have one extra entry for singletons and unseen words. A word without
    a dedicated output class is assigned one by looking up its count in `levels`, the sorted
    distinct counts.
    """

    words: pd.Index
    outputs: np.ndarray
    log_shares: np.ndarray
    output_counts: np.ndarray
    levels: np.ndarray
    level_outputs: np.ndarray
    rare: DataFrame | None = None

    def for_tasks(self) -> "Vocabulary":
        """Return a copy without the `rare` DataFrame, which cannot be serialized to executors."""
        return self._replace(rare=None)

    def including(self, words: np.ndarray, counts: np.ndarray) -> "Vocabulary":
        """Return a copy extended with the given rows of `rare`, ignoring duplicates."""
        words, first_indices = np.unique(words, return_index=True)
        outputs = self.level_outputs[
            np.searchsorted(self.levels, counts[first_indices])
        ]
        log_shares = np.log(counts[first_indices] / self.output_counts[outputs])
        return self._replace(
            words=pd.Index(np.concatenate([self.words, words])),
            outputs=np.insert(self.outputs, -1, outputs),
            log_shares=np.insert(self.log_shares, -1, log_shares),
        )

    def covering(self, texts: list[bytes]) -> "Vocabulary":
        """Return the vocabulary extended with the `rare` words found in a small batch of texts."""
        if self.rare is None:
            return self
        lookup_keys = pa.table({"word": np.unique(_words(b" ".join(texts)))})
        matched_df = self.rare.join(
            self.rare.sparkSession.createDataFrame(lookup_keys), "word", "left_semi"
        )
        return self.including(*(column.to_numpy() for column in matched_df.toArrow()))

    def tokens(self, texts: list[bytes]) -> Tokens:
        """Tokenize and concatenate texts, with padding so that no context window spans two."""
        words = [_words(text) for text in texts]
        ranks = self.words.get_indexer(np.concatenate(words))
        doc_indices = np.repeat(np.arange(len(texts)), list(map(len, words)))
        positions = np.arange(len(ranks)) + RADIUS * (doc_indices + 1)
        inputs = np.full(len(ranks) + RADIUS * (len(texts) + 1), _PADDING_INPUT)
        is_dedicated = (ranks >= 0) & (ranks < _DEDICATED_INPUTS)
        inputs[positions] = np.where(
            is_dedicated, ranks, _DEDICATED_INPUTS + self.outputs[ranks]
        )
        return Tokens(ranks, doc_indices, positions, inputs)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_text_chunks(batch["text"], _COUNT_CHUNK_BYTES):
            words = np.sort(np.concatenate([_words(text) for text in texts]))
            starts, counts = find_runs(words)
            yield pa.record_batch({"word": words[starts], "count": counts})


def count_vocabulary(docs: DataFrame, size: int) -> Vocabulary:
    """Count all words and keep the `size` most frequent in memory, excluding singletons.

    Words with a dedicated network input are always kept in memory, regardless of `size`. A corpus
    of n words has fewer than sqrt(2n) distinct counts, so these are safe to collect to the driver.
    """
    counts_df = docs.select("text").mapInArrow(_count_words, "word long, count long")
    counts_df = pin(counts_df.groupBy("word").agg(F.sum("count").alias("count")))
    histogram = (
        counts_df.groupBy("count")
        .agg(F.count("*").alias("types"))
        .toArrow()
        .sort_by("count")
    )
    levels, num_types = (column.to_numpy() for column in histogram)
    count = col("count")
    size = max(size, _DEDICATED_INPUTS)
    rare_df = None
    min_count = int(levels[np.cumsum(num_types[::-1])[::-1] >= size].max(initial=2))
    frequent_df = (
        counts_df.where(count >= min_count).orderBy(desc(count), "word").limit(size)
    )
    words, counts = (column.to_numpy() for column in frequent_df.toArrow())
    if num_types[levels > 1].sum() > size:
        is_rare = (count < min_count) | (
            (count == min_count) & (col("word") > int(words[-1]))
        )
        rare_df = pin(counts_df.where((count > 1) & is_rare))
    release_checkpoints(counts_df)

    dedicated_counts = counts[:_DEDICATED_OUTPUTS]
    level_totals = np.where(levels > 1, levels * num_types, 0)
    shared_total = level_totals.sum() - dedicated_counts.sum()
    quantiles = np.maximum(0, shared_total - np.cumsum(level_totals)) / max(
        1, shared_total
    )
    bins = _DEDICATED_OUTPUTS + (quantiles * (OUTPUTS - 1 - _DEDICATED_OUTPUTS)).astype(
        np.int64
    )
    level_outputs = np.where(levels > 1, bins, OUTPUTS - 1)
    num_shared_types = num_types - np.bincount(
        np.searchsorted(levels, dedicated_counts), minlength=len(levels)
    )
    output_counts = np.bincount(level_outputs, levels * num_shared_types, OUTPUTS)
    output_counts[: len(dedicated_counts)] = dedicated_counts
    output_counts[-1] += 1

    shared_outputs = level_outputs[
        np.searchsorted(levels, counts[len(dedicated_counts) :])
    ]
    outputs = np.concatenate(
        [np.arange(len(dedicated_counts)), shared_outputs, [OUTPUTS - 1]]
    )
    log_shares = np.log(np.append(counts, 1) / output_counts[outputs])
    return Vocabulary(
        pd.Index(words),
        outputs,
        log_shares,
        output_counts,
        levels,
        level_outputs,
        rare_df,
    )


def _training_step(steps: int) -> Column:
    return shiftright("draw", 40) % steps


class ShardedCorpus(NamedTuple):
    """`docs` partitioned by training step and shard, with the `rare` word counts of each `part`."""

    docs: DataFrame
    drawn: DataFrame
    shards: int
    steps: int
    rare: DataFrame | None

    def dealt(self, step: int | None = None) -> DataFrame:
        """Return the shards of one or all steps, each starting with header rows of rare words."""
        df = (
            self.drawn
            if step is None
            else self.drawn.where(_training_step(self.steps) == step)
        )
        if self.rare is not None:
            part_id = col("part")
            rare_df = (
                self.rare
                if step is None
                else self.rare.where(part_id % self.steps == step)
            )
            # A shard's id is the smallest `draw` that maps to it, so header rows sort first.
            headers_df = rare_df.select(
                floor(part_id / self.steps).alias("draw"), "words", "counts"
            )
            df = df.unionByName(headers_df, allowMissingColumns=True)
        return repartition_into_shards(df, self.shards)


def _shard_corpus(
    docs: DataFrame, vocabulary: Vocabulary, shard_bytes: int, steps: int
) -> ShardedCorpus:
    """Shard the documents and join their rare words to the counts. The join has no hot keys."""
    hashed_df = with_sampling_hash(docs)
    num_shards = count_shards(docs, shard_bytes * steps)
    if vocabulary.rare is None:
        return ShardedCorpus(docs, hashed_df, num_shards, steps, None)
    frequent_words = vocabulary.words

    def extract_rare_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part_ids = batch["part"].to_numpy()
            for texts in iter_text_chunks(batch["text"]):
                words_by_text = [_words(text) for text in texts]
                words = np.concatenate(words_by_text)
                word_part_ids = np.repeat(
                    part_ids[: len(texts)], list(map(len, words_by_text))
                )
                is_rare = frequent_words.get_indexer(words) < 0
                part_ids = part_ids[len(texts) :]
                yield pa.record_batch(
                    {"part": word_part_ids[is_rare], "word": words[is_rare]}
                )

    part_id = col("draw") % num_shards * steps + _training_step(steps)
    rare_df = (
        hashed_df.select(part_id.alias("part"), "text")
        .mapInArrow(extract_rare_words, "part long, word long")
        .join(vocabulary.rare, "word")
        .groupBy("part")
        .agg(collect_list(struct("word", "count")).alias("found"))
        .select(
            "part", col("found.word").alias("words"), col("found.count").alias("counts")
        )
    )
    return ShardedCorpus(docs, hashed_df, num_shards, steps, pin(rare_df))


def _with_vocabulary(
    shard: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[tuple[pa.RecordBatch, Vocabulary]]:
    """Yield each document batch with the vocabulary extended from the shard's header rows."""
    shard_vocab, words, counts = vocabulary, [], []
    for batch in shard:
        if num_headers := batch["text"].null_count:
            words.append(batch["words"].flatten().to_numpy())
            counts.append(batch["counts"].flatten().to_numpy())
            shard_vocab = vocabulary.including(
                np.concatenate(words), np.concatenate(counts)
            )
        if num_headers < len(batch):
            yield batch[num_headers:], shard_vocab


class MaskedLanguageModel(NamedTuple):
    """A fitted model: its vocabulary, `WindowNetwork` parameters and training `corpus`."""

    vocabulary: Vocabulary
    parameters: np.ndarray
    corpus: ShardedCorpus | None = None

    def score_texts(self, texts: list[bytes]) -> list[tuple[int, float]]:
        """Return the token count and the sum of token log-probabilities for each text."""
        vocabulary = self.vocabulary.covering(texts)
        network = WindowNetwork(self.parameters)
        tokens = vocabulary.tokens(texts)
        targets = vocabulary.outputs[tokens.ranks]
        scores = vocabulary.log_shares[tokens.ranks]
        for start in range(0, len(targets), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            scores[batch] += network.log_probabilities(
                tokens.windows(batch), targets[batch]
            )
        lengths = np.bincount(tokens.documents, minlength=len(texts))
        totals = np.bincount(tokens.documents, scores, len(texts))
        return list(zip(lengths.tolist(), totals.tolist()))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `pseudo_log_likelihood` and `pseudo_perplexity` per row.

        Log-likelihoods are in nats. Null or blank text has no tokens, a log-likelihood of 0 and a
        null perplexity. Rows are scored independently and without truncation, so null and
        duplicate ids do not affect the result.
        """
        task_vocab = self.vocabulary.for_tasks()
        parameters = self.parameters
        if self.vocabulary.rare is None:
            input_df = docs.select("doc_id", text_or_empty().alias("text"))
        elif self.corpus and docs is self.corpus.docs:
            input_df = self.corpus.dealt()
        else:
            input_df = _shard_corpus(
                docs, self.vocabulary, _SCORE_CHUNK_BYTES, 1
            ).dealt()

        def score_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, shard_vocab in _with_vocabulary(batches, task_vocab):
                score_texts = MaskedLanguageModel(shard_vocab, parameters).score_texts
                scores = (
                    result
                    for texts in iter_text_chunks(batch["text"])
                    for result in score_texts(texts)
                )
                lengths, totals = map(
                    pa.array, zip(*scores), (pa.int64(), pa.float64())
                )
                yield pa.record_batch(
                    dict(doc_id=batch["doc_id"], n_tokens=lengths, total=totals)
                )

        schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long, total double"
        return input_df.mapInArrow(score_shard, schema).select(
            "doc_id",
            "n_tokens",
            col("total").alias("pseudo_log_likelihood"),
            exp(-try_divide("total", "n_tokens")).alias("pseudo_perplexity"),
        )


def _train_shards(
    sharded_df: DataFrame,
    vocabulary: Vocabulary,
    state: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Run Adagrad on each shard, starting from `state`, and average the results.

    `state` holds the parameters and their accumulated squared gradients.
    """

    def train_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = state.copy()
        rng = np.random.default_rng(0)
        network = WindowNetwork(local_state[0])
        squared_grads = local_state[1]
        buffer = np.empty_like(local_state[1])
        chunks = (
            (texts, shard_vocab)
            for batch, shard_vocab in _with_vocabulary(batches, vocabulary)
            for texts in iter_text_chunks(batch["text"])
        )
        for texts, shard_vocab in chunks:
            tokens = shard_vocab.tokens(texts)
            targets = shard_vocab.outputs[tokens.ranks]
            order = rng.permutation(len(tokens.ranks))
            for start in range(0, len(order), _BATCH_TOKENS):
                batch_indices = order[start : start + _BATCH_TOKENS]
                gradient = network.gradient(
                    tokens.windows(batch_indices), targets[batch_indices]
                )
                squared_grads += np.square(gradient, out=buffer)
                gradient *= learning_rate
                gradient /= np.sqrt(squared_grads, out=buffer)
                network.parameters -= gradient
        yield pa.record_batch(
            {
                "state": pa.ListArray.from_arrays(
                    [0, local_state.size], local_state.ravel()
                )
            }
        )

    averaged = (
        sharded_df.mapInArrow(train_shard, "state array<float>")
        .select(posexplode("state").alias("place", "value"))
        .groupBy("place")
        .agg(avg("value").cast("float").alias("value"))
        .toArrow()
    )
    new_state = state.copy()
    new_state.ravel()[averaged["place"].to_numpy()] = averaged["value"].to_numpy()
    return new_state


def fit_masked_lm(
    docs: DataFrame,
    vocabulary_size: int = 200_000,
    steps: int = 4,
    shard_bytes: int = 8 << 20,
    learning_rate: float = 0.1,
) -> MaskedLanguageModel:
    """Fit the model on all rows, split across `steps` rounds of training and parameter averaging.

    Rows are not deduplicated. An empty corpus produces a model with an empty vocabulary. Each task
    holds `vocabulary_size` words in memory to avoid joining them; this does not affect scores.
    """
    vocabulary = count_vocabulary(docs, vocabulary_size)
    initial_params = WindowNetwork.untrained(vocabulary.output_counts).parameters
    state = np.stack([initial_params, np.full_like(initial_params, 0.1)])
    corpus = _shard_corpus(docs, vocabulary, shard_bytes, steps)
    for step in range(steps):
        state = _train_shards(
            corpus.dealt(step), vocabulary.for_tasks(), state, learning_rate
        )
    return MaskedLanguageModel(vocabulary, state[0], corpus)
