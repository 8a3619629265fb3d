"""Detect and remove benchmark contamination in training documents.

Benchmark items are compiled into a suffix automaton that each task uses to scan its documents, so
the corpus is neither exploded into n-grams nor shuffled. A benchmark too large for one automaton is
sharded; the few matches from all but the last shard are materialised and joined to the documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.llm.frames import column, map_texts, materialise
from gridstats.llm.ragged import Ragged, Words, lengths_to_offsets
from gridstats.llm.suffix_automaton import Span, SuffixAutomaton, tokenize_normalised

SHARD_BYTES = 1 << 20

_SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
_MATCHES_SCHEMA = (
    f"n_words BIGINT, n_hit BIGINT, spans {_SPANS_TYPE}, item_ids ARRAY<STRING>"
)
_PREVIOUS_MATCHES_TYPE = f"ARRAY<STRUCT<spans: {_SPANS_TYPE}, item_ids: ARRAY<STRING>>>"


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


class _Matches:
    """One automaton's matches in a block of texts, merged with those from previous shards."""

    def __init__(
        self,
        automaton: SuffixAutomaton,
        texts: Ragged,
        previous: pa.Array | None = None,
    ):
        self.words = tokenize_normalised(texts)
        spans = defaultdict(list)
        self.items = defaultdict(set)
        for row, matched_spans, item_ids in automaton.find(self.words):
            spans[row] += matched_spans
            self.items[row] |= item_ids
        for row in (
            () if previous is None else np.flatnonzero(previous.is_valid()).tolist()
        ):
            for shard in previous[row].as_py():
                spans[row] += [(span["start"], span["end"]) for span in shard["spans"]]
                self.items[row].update(shard["item_ids"])
        self.spans = {row: merge_spans(spans[row]) for row in sorted(spans)}
        self.hits = np.zeros(len(texts), np.int64)
        for row, merged in self.spans.items():
            self.hits[row] = sum(end - start for start, end in merged)

    def contaminated(self, coverage: Fraction) -> np.ndarray:
        meets_threshold = (
            self.hits * coverage.denominator >= self.words.counts * coverage.numerator
        )
        return (self.hits > 0) & meets_threshold

    def columns(self) -> list[np.ndarray | pa.Array]:
        span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        item_ids = {row: sorted(self.items[row]) for row in self.spans}
        list_arrays = [
            self._lists(self.spans, span_type),
            self._lists(item_ids, pa.string()),
        ]
        return [self.words.counts, self.hits, *list_arrays]

    def _lists(self, row_values: dict[int, list], value_type: pa.DataType) -> pa.Array:
        lengths = np.zeros(len(self.hits), np.int64)
        lengths[list(row_values)] = [len(values) for values in row_values.values()]
        flat = pa.array(
            [value for values in row_values.values() for value in values], value_type
        )
        return pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(lengths), pa.int32()), flat
        )


def _shard_items(items_df: DataFrame, shard_bytes: int) -> Iterator[list]:
    """Yield at least one shard, each with up to `shard_bytes` of items or one oversized item."""
    items_df = items_df.where("text <> ''").distinct()
    items_df = items_df.selectExpr(
        "id", "binary(text) AS text", "octet_length(concat_ws('', id, text)) AS size"
    )
    num_partitions = (items_df.agg(F.sum("size")).first()[0] or 0) // shard_bytes + 1
    shard, current_bytes = [], 0
    for item in items_df.repartition(num_partitions).toLocalIterator():
        if shard and current_bytes + item.size > shard_bytes:
            yield shard
            shard, current_bytes = [], 0
        shard.append(item)
        current_bytes += item.size
    yield shard


def _scan_documents(
    documents: DataFrame,
    items_df: DataFrame,
    finalise: Callable[[SuffixAutomaton, Ragged, pa.Array], list],
    result_schema: str,
    window: int,
    key: str,
    text: str,
    keep_cols: Sequence[str],
    shard_bytes: int,
) -> DataFrame:
    """Scan the documents against every benchmark shard, applying `finalise` on the last one.

    Returns a `row` struct of `keep_cols`, followed by the `result_schema` columns from `finalise`.
    """
    if window < 1:
        raise ValueError("a window has at least one word")

    def build_automaton(shard: list) -> SuffixAutomaton:
        texts = Ragged.from_texts([bytes(item.text) for item in shard])
        return SuffixAutomaton([item.id for item in shard], texts, window)

    def find_matches(automaton: SuffixAutomaton, texts: Ragged) -> list:
        return _Matches(automaton, texts).columns()

    df = documents.select(
        F.struct(
            column(key).alias("key"), F.xxhash64(column(text)).alias("digest")
        ).alias("id"),
        column(text).alias("text"),
        F.struct(*map(column, keep_cols)).alias("row"),
    )
    shards = _shard_items(items_df, shard_bytes)
    match_dfs = []
    shard = next(shards)
    for next_shard in shards:
        match_df = map_texts(
            df,
            "text",
            partial(find_matches, build_automaton(shard)),
            _MATCHES_SCHEMA,
            ["id"],
        )
        match_dfs.append(materialise(match_df.where("n_hit > 0"), "benchmark-matches"))
        shard = next_shard
    previous = F.lit(None).cast(_PREVIOUS_MATCHES_TYPE)
    if match_dfs:
        match_agg = F.collect_set(F.struct("spans", "item_ids")).alias("earlier")
        df = df.join(
            reduce(DataFrame.union, match_dfs).groupBy("id").agg(match_agg),
            "id",
            "left",
        )
        previous = F.col("earlier")
    return map_texts(
        df,
        "text",
        partial(finalise, build_automaton(shard)),
        result_schema,
        ["row"],
        [previous],
    )


def _select_benchmark_items(
    benchmark: DataFrame, item_key: str, item_text: str
) -> DataFrame:
    return benchmark.select(
        column(item_key).cast("string").alias("id"),
        column(item_text).cast("string").alias("text"),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    coverage: float = 0.05,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return `key`, `n_words`, `n_hit`, `spans`, `item_ids` and `contaminated` for each document.

    A word matches if it is part of a `window`-word n-gram shared with a benchmark item, or of a
    full occurrence of a shorter item. `spans` holds the zero-based, half-open ranges of matched
    words, and `item_ids` the distinct matching item ids as sorted strings. A document is
    contaminated if it has matches and its fraction of matched words is at least `coverage`.

    Null texts count as empty, and items without words never match. An item with a null id can
    match but is omitted from `item_ids`. Duplicate documents are preserved; items are deduplicated.
    Other columns are ignored. Each automaton holds up to `shard_bytes` of items, or a single item.
    """
    threshold = Fraction(coverage).limit_denominator()

    def flag_documents(
        automaton: SuffixAutomaton, texts: Ragged, previous: pa.Array
    ) -> list:
        matches = _Matches(automaton, texts, previous)
        return [*matches.columns(), matches.contaminated(threshold)]

    items_df = _select_benchmark_items(benchmark, item_key, item_text)
    schema = f"{_MATCHES_SCHEMA}, contaminated BOOLEAN"
    scanned_df = _scan_documents(
        documents,
        items_df,
        flag_documents,
        schema,
        window,
        key,
        text,
        [key],
        shard_bytes,
    )
    return scanned_df.select("row.*", *scanned_df.columns[1:])


def _remove_spans(texts: Ragged, words: Words, row: int, spans: list[Span]) -> bytes:
    """Return the text at `row` with the bytes from each span's first to last word removed."""
    first_idx, last_idx = (np.array(spans) + words.offsets[row] - [0, 1]).T
    lengths = words.spelling.offsets[last_idx + 1] - words.spelling.offsets[last_idx]
    boundaries = np.column_stack(
        [words.starts[first_idx], words.starts[last_idx] + lengths]
    ).ravel()
    return np.concatenate(
        np.split(texts[row], boundaries - texts.offsets[row])[::2]
    ).tobytes()


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    coverage: float = 0.05,
    key: str = "doc_id",
    text: str = "text",
    length: str | None = None,
    item_key: str = "item_id",
    item_text: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the rest, keeping all columns.

    See `find_contamination` for thresholds and edge cases. Documents without matches, including
    those with null text, are unchanged. When spans are removed, the column named by `length` is set
    to the new character count. If removing a span joins the surrounding text into a new match, the
    document is dropped. For a sharded benchmark, this check only covers the last shard.
    """
    threshold = Fraction(coverage).limit_denominator()

    def clean_documents(
        automaton: SuffixAutomaton, texts: Ragged, previous: pa.Array
    ) -> list:
        matches = _Matches(automaton, texts, previous)
        is_contaminated = matches.contaminated(threshold)
        cleaned_texts = [None] * len(texts)
        for row, spans in matches.spans.items():
            if not is_contaminated[row]:
                cleaned_texts[row] = _remove_spans(texts, matches.words, row, spans)
        has_new_match = _Matches(automaton, Ragged.from_texts(cleaned_texts)).hits > 0
        return [is_contaminated | has_new_match, pa.array(cleaned_texts, pa.binary())]

    items_df = _select_benchmark_items(benchmark, item_key, item_text)
    columns = documents.columns
    schema = "dropped BOOLEAN, shortened BINARY"
    scanned_df = _scan_documents(
        documents,
        items_df,
        clean_documents,
        schema,
        window,
        key,
        text,
        columns,
        shard_bytes,
    )
    cleaned_text = F.col("shortened").cast("string")
    exprs = {name: F.col("row")[name] for name in columns}
    exprs[text] = F.coalesce(cleaned_text, exprs[text])
    if length:
        exprs[length] = F.coalesce(F.char_length(cleaned_text), exprs[length])
    return scanned_df.where("NOT dropped").select(
        *(exprs[name].alias(name) for name in columns)
    )
