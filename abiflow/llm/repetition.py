"""Quality rules on repetition: how much of a text lies in repeated n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abiflow.llm import text_arrays as ta
from abiflow.session import ship_package, table

#: Largest share of a text's word characters that may lie in repeated runs of n words.
MAX_REPEATED = {5: 0.4, 7: 0.3, 10: 0.2}
#: Largest share of a text's characters that may lie in lines equal to an earlier line.
MAX_DUPLICATE_LINES = 0.3
MIN_WORDS = 50

_WORD = ta.separated_by(ta.SPACE)
_LINE = ta.separated_by(b"\n")
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def measure(texts: ta.Texts, lengths: tuple[int, ...]) -> dict[str, np.ndarray]:
    """The statistics of each text: counts as int64, shares of characters as float64."""
    found = ta.words(texts, _WORD)
    characters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    size = characters[found.end] - characters[found.start]
    word_chars = texts.per_text(found.text, size)
    owner = ta.mix(found.text.astype(np.uint64) + np.uint64(1))

    def in_repeats(n: int) -> np.ndarray:
        first, key = ta.ngrams(found, n)
        again = ta.repeated(key ^ owner[first])
        return ta.covered(first[again], n, len(size))

    lines = ta.words(texts, _LINE)
    word_starts = np.searchsorted(found.start, [lines.start, lines.end])
    full = word_starts[1] > word_starts[0]
    line_text, line_key = lines.text[full], lines.hash[full]
    line_size = (characters[lines.end] - characters[lines.start])[full]
    order = np.lexsort((np.arange(len(line_key)), line_key, line_text))
    same = np.zeros(len(order), bool)
    same[1:] = (line_key[order][1:] == line_key[order][:-1]) & (
        line_text[order][1:] == line_text[order][:-1]
    )
    copies = order[same]

    result = {
        "n_words": texts.per_text(found.text),
        "word_chars": word_chars,
        "n_symbols": texts.per_text(texts.owner(np.flatnonzero(_SYMBOL[texts.data]))),
        "n_dup_lines": texts.per_text(line_text[copies]),
        "n_repeat_words": texts.per_text(found.text[in_repeats(3)]),
    }
    total = np.maximum(characters[texts.offsets[1:]] - characters[texts.offsets[:-1]], 1)
    result["dup_line_share"] = texts.per_text(line_text[copies], line_size[copies]) / total
    for n in lengths:
        inside = in_repeats(n)
        result[f"repeat_{n}_share"] = texts.per_text(found.text[inside], size[inside]) / np.maximum(
            word_chars, 1
        )
    return result


def repetition_rules(
    documents: DataFrame,
    text: str = "text",
    id_column: str = "doc_id",
    min_words: int = MIN_WORDS,
    max_repeated: Mapping[int, float] = MAX_REPEATED,
    max_duplicate_lines: float = MAX_DUPLICATE_LINES,
) -> DataFrame:
    """Measure repetition in every text and decide whether to keep it.

    Words are runs without ASCII white space.  `base_failed` marks texts of
    fewer than `min_words` words, or with over half of their words in repeated
    runs of three.  Other texts are kept while the share of characters in
    repeated runs of n words stays within `max_repeated[n]`, for each n, and
    that in lines equal to an earlier line within `max_duplicate_lines`.

    One row per input row, in one pass without a shuffle.  A null text counts
    as empty and fails the base rule; other columns are ignored.
    """
    ship_package(documents.sparkSession)
    lengths = tuple(sorted(max_repeated))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    shares = ["dup_line_share", *(f"repeat_{n}_share" for n in lengths)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, texts in ta.slices(batches, "text"):
            found = measure(texts, lengths)
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), *(pa.array(found[c]) for c in counts + shares)],
                names=[id_column, *counts, *shares],
            )

    source = documents.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    schema = ", ".join(
        [f"`{id_column}` {kind}", *(f"{c} bigint" for c in counts), *(f"{c} double" for c in shares)]
    )
    measured = source.mapInArrow(run, schema)
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    verdict = F.col("dup_line_share") <= max_duplicate_lines
    for n, most in max_repeated.items():
        verdict = verdict & (F.col(f"repeat_{n}_share") <= most)
    return measured.select(
        id_column, *counts, base.alias("base_failed"), (~base & verdict).alias("kept"), *shares
    )


def repetition_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repetition statistics and verdict of every document under `root`."""
    return repetition_rules(table(spark, root, "documents"))
