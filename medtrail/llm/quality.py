"""Text quality rules whose limits follow from the texts of the same kind."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize

#: Words in a run that must not come back in the same text.
_RUN = 8
_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals"]

#: What is judged: how it follows from the counts, and how far beyond the
#: middle half of its kind a text may always be.
SHARES = {
    "word_length": ("word_chars / n_words", 1.0),
    "symbols": ("n_symbols / n_words", 0.1),
    "dup_lines": ("n_dup_lines / n_lines", 0.4),
    "capitals": ("n_capitals / word_chars", 0.1),
}
#: Texts may also be this many times the width of the middle half away from it.
_WIDTHS = 4.0
#: A source with fewer texts of a language is judged by all texts of the language.
LEAST_TEXTS = 200
#: Texts with fewer words, or a larger share of repeated ones, always fail.
LEAST_WORDS, MOST_REPEATED_PERCENT = 20, 30


def _repeated(words: list[bytes]) -> int:
    """How many words lie in runs of eight that the text has twice or more."""
    runs = list(zip(*(words[k:] for k in range(_RUN))))
    if len(set(runs)) == len(runs):
        return 0
    times, covered, end = Counter(runs), 0, 0
    for at, run in enumerate(runs):
        if times[run] > 1:
            covered += at + _RUN - max(at, end)
            end = at + _RUN
    return covered


def _measure(text: bytes) -> tuple[int, ...]:
    """The numbers that `COUNTS` names."""
    count = lambda chars: len(text) - len(text.translate(None, chars))
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    characters = len(text.decode("utf-8", "replace")) - count(_SPACE)
    return (
        len(words), characters, count(_SYMBOLS), len(lines), len(lines) - len(set(lines)), _repeated(words),
        count(_CAPITALS),
    )


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source) of `docs(doc_id, text, lang, source)` with `COUNTS`, all bigint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_measure(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch.column(3).cast(pa.binary())]
            columns = zip(*rows) if rows else [()] * len(COUNTS)
            yield pa.RecordBatch.from_arrays(batch.columns[:3] + [pa.array(c, pa.int64()) for c in columns], ["doc_id", "lang", "source", *COUNTS])

    schema = "doc_id bigint, lang string, source string, " + ", ".join(f"{c} bigint" for c in COUNTS)
    return docs.select(F.col("doc_id").cast("bigint"), "lang", "source", "text").mapInArrow(run, schema)


def _limits(texts: DataFrame) -> DataFrame:
    """(lang, source, limits) for each language and source of measured texts.

    One quantile sketch per share, language and source is made where the texts
    are. Sketches can be merged, so those of a language come from those of its
    sources, without another look at the texts.
    """
    sketched = [F.kll_sketch_agg_double(F.expr(share)).alias(name) for name, (share, _) in SHARES.items()]
    of_source = texts.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *sketched)
    merged = of_source.groupBy(F.col("lang").alias("l")).agg(*(F.kll_merge_agg_double(name).alias(f"{name}_l") for name in SHARES))

    def limits(name: str, least: float) -> Column:
        sketch = F.when(F.col("n") >= LEAST_TEXTS, F.col(name)).otherwise(F.col(f"{name}_l"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        beyond = F.greatest(_WIDTHS * (high - low), F.lit(least))
        return F.struct((low - beyond).alias("low"), (high + beyond).alias("high")).alias(name)

    found = of_source.join(merged, F.col("lang").eqNullSafe(F.col("l")))
    return found.select("lang", "source", F.struct(*(limits(name, least) for name, (_, least) in SHARES.items())).alias("limits"))


def judged(docs: DataFrame) -> DataFrame:
    """Measures every row of `docs(doc_id, text, lang, source)` and judges it by
    what is usual among the texts of its language and source.

    Columns: doc_id, lang, source, the counts of `COUNTS`, `base_failed` for
    texts that are too short or mostly repeat themselves, and `kept`. A text is
    kept if it passes that and each of its `SHARES` lies within the limits of its
    language and source: the middle half of the texts there, widened by a
    multiple of its own width.

    Texts that fail the first test do not shape the limits. A missing text is
    empty and fails; a missing language or source is a kind of its own. Equal
    rows are judged alike, each by itself. Other columns are ignored.
    """
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    # Written once: the texts are measured here, judged below.
    texts = materialize(measured(docs).withColumn("base_failed", base_failed))
    usual = _limits(texts.where("not base_failed")).select(F.struct("lang", "source").alias("kind"), "limits")
    within = [F.expr(share).between(F.col(f"limits.{name}.low"), F.col(f"limits.{name}.high")) for name, (share, _) in SHARES.items()]
    passed = F.when(~F.col("base_failed"), reduce(Column.__and__, within))
    return texts.join(usual, F.struct("lang", "source").eqNullSafe(F.col("kind")), "left").select(
        *texts.columns, F.coalesce(passed, F.lit(False)).alias("kept")
    )
