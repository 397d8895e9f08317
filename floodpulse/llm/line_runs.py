"""Incrementally deduplicate lines that are shared by many documents.

Each line hash seen so far is stored in exactly one sorted run. A new batch is checked against the
runs with sort-merge anti joins. Its first occurrences become a new run, and all other lines are
logged as duplicates. Runs are compacted into levels of increasing size, as in an LSM tree, so each
batch joins against only a few.

All runs use the same bucketing, so joins shuffle only the batch. The batch is first aggregated to
one row per line hash, so very frequent lines cause no skew. The bucket count grows with the runs to
keep task size bounded. The module uses only Spark SQL.
"""

from __future__ import annotations

import json
import math
import string
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    sort_array,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from floodpulse import storage
from floodpulse.errors import InputError
from floodpulse.llm.buckets import (
    get_max_buckets,
    read_bucketed,
    save_bucketed,
    get_default_buckets,
)
from floodpulse.llm.frames import select_texts_with_id, sanitize_text
from floodpulse.operators.joins import attach, estimate_size_bytes
from floodpulse.operators.shaping import evaluate_once, segment
from floodpulse.sources.versioned import AppendTable

# Two 64-bit halves. The collision probability is about 1e-15 for a trillion distinct lines.
_HASH_COLUMNS = ["high", "low"]
_RUN_SCHEMA = "high long, low long, doc_id long"

_WHITE_SPACE = " \t\n\v\f\r"


def remove_common_lines(
    documents: DataFrame, min_chars: int = 40, min_documents: int = 5, batches: int = 4
) -> DataFrame:
    """Remove lines found in at least ``min_documents`` documents from all but the largest id.

    Lines are compared as in :func:`hash_lines`. Documents are added to a new :class:`LineRuns` in
    ``batches`` descending ``doc_id`` ranges; the result does not depend on the batch count.
    Returns the output of :func:`drop_lines`.

    A null or empty text is one empty line, and texts are never truncated. A line repeated within a
    document counts once, and its occurrences are kept or dropped together. Rows that share an id
    count as one document, and each produces an output row. Rows with a null id are excluded from
    matching and keep all their lines. Other columns are ignored, and empty input gives an empty
    result.
    """
    if min_documents < 2 or batches < 1:
        raise InputError("min_documents must be at least 2, and batches at least 1")
    spark = documents.sparkSession
    path = storage.scratch_path(spark, "common-lines")
    with storage.scratch_scope(spark):
        lines = storage.materialize(hash_lines(documents, min_chars))
        runs = LineRuns(spark, storage.scratch_path(spark, "line-runs"))
        for batch in _batch_by_descending_id(lines, batches):
            runs.add(batch)
        dropped_lines = storage.save_table(runs.common_repeats(min_documents), path)
    return drop_lines(documents, dropped_lines)


def _batch_by_descending_id(lines: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Split lines into at most ``batches`` id ranges of roughly equal size."""
    percentiles = [i / batches for i in range(batches)]
    lower_bounds = (
        lines.agg(percentile_approx("doc_id", percentiles, 100)).first()[0] or []
    )
    for lower_bound in sorted(set(lower_bounds), reverse=True)[:-1]:
        yield lines.where(col("doc_id") >= lower_bound)
        lines = lines.where(col("doc_id") < lower_bound)
    yield lines


def hash_lines(documents: DataFrame, min_chars: int = 40) -> DataFrame:
    """Hash each line with at least ``min_chars`` code points after trimming ASCII whitespace.

    ASCII letters are lowercased first. Each row contains the hash, ``doc_id``, a zero-based
    ``line_no``, and a ``text_hash`` that distinguishes texts with the same id.
    """
    exploded = posexplode(split("text", "\n")).alias("line_no", "line")
    lines = _with_text_hash(select_texts_with_id(documents)).select(
        "doc_id", "text_hash", exploded
    )
    trimmed = evaluate_once(lines, "line", btrim("line", lit(_WHITE_SPACE)))
    # ``lower`` is much faster, but would also change non-ASCII letters.
    key = when(length("line") == octet_length("line"), lower("line")).otherwise(
        translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    hash_columns = (xxhash64(lit(name), "key").alias(name) for name in _HASH_COLUMNS)
    return (
        trimmed.where(length("line") >= min_chars)
        .withColumn("key", key)
        .select(*hash_columns, "doc_id", "text_hash", "line_no")
    )


def drop_lines(documents: DataFrame, dropped_lines: DataFrame) -> DataFrame:
    """Remove the lines listed by :meth:`LineRuns.common_repeats` from their documents.

    For each row, returns ``doc_id``, the remaining lines as ``text``, the original ``n_lines``, and
    the removed line numbers as ``dropped_lines``. A null text becomes an empty string.
    """
    texts = documents.select(col("doc_id").cast("long"), sanitize_text())
    joined = attach(_with_text_hash(texts), dropped_lines, ["doc_id", "text_hash"])
    retained_indices = array_except(
        sequence(lit(0), F.size("lines") - 1), "dropped_lines"
    )
    cleaned_text = array_join(
        transform(retained_indices, lambda i: col("lines")[i]), "\n"
    )
    return evaluate_once(joined, "lines", split("text", "\n")).select(
        "doc_id",
        when(isnull("dropped_lines"), col("text"))
        .otherwise(cleaned_text)
        .alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        coalesce("dropped_lines", array()).alias("dropped_lines"),
    )


def _with_text_hash(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text_hash", xxhash64("text"))


def _common_lines(duplicates: DataFrame, min_documents: int) -> DataFrame:
    doc_counts = duplicates.groupBy(*_HASH_COLUMNS).agg(
        count_distinct("doc_id").alias("others")
    )
    return doc_counts.where(col("others") + 1 >= min_documents).select(*_HASH_COLUMNS)


def _collect_dropped_lines() -> Column:
    return sort_array(collect_set("line_no")).alias("dropped_lines")


@dataclass(frozen=True)
class Run:
    """Metadata for a sorted run: directory name, level, batch count, bucket count and byte size."""

    name: str
    level: int
    batches: int
    buckets: int
    size: int


class LineRuns:
    """An index of the line hashes of all batches so far, persisted across sessions.

    New runs are written to level 0. Once it has ``ratio`` runs, they are compacted into the deeper
    levels, each of which holds one run and ``ratio`` times as many batches as the previous level.
    A batch is committed when its duplicates are logged, so an interrupted batch has no effect. Runs
    that :meth:`runs` no longer lists may be archived. Once buckets exceed ``bucket_bytes``, all
    runs are merged into one with at least twice as many buckets, up to Spark's limit.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ratio: int = 3,
        bucket_bytes: int = 128 << 20,
    ) -> None:
        if ratio < 2 or bucket_bytes < 1:
            raise InputError(
                "the ratio between levels must be at least 2, and bucket_bytes 1"
            )
        self._spark = spark
        self._folder = folder
        self._ratio = ratio
        self._repeats = AppendTable(spark, f"{folder}/repeats")
        self._bucket_bytes = bucket_bytes

    def runs(self) -> list[Run]:
        """List the active runs, which together contain every line hash seen so far."""
        return [Run(**run) for run in self._state().get("runs", ())]

    def add(self, lines: DataFrame, batch: int | None = None) -> DataFrame:
        """Add a batch of :func:`hash_lines` rows and return those first seen in another document.

        Earlier batches take precedence, then larger ids within a batch. ``lines`` is read twice, so
        materialize it first. Batches are numbered from 0, and adding a batch number is idempotent.
        """
        version = self._repeats.next_version()
        if batch is not None and batch < version:
            return segment(self._repeats.log(), version=batch).drop("version")
        version = batch or version

        runs = self._compacted(self._spread_out(self.runs()))
        buckets = runs[0].buckets if runs else get_default_buckets(self._spark)
        distinct_lines = lines.groupBy(*_HASH_COLUMNS).agg(
            F.max("doc_id").alias("doc_id")
        )
        new_lines = distinct_lines.repartition(buckets, *_HASH_COLUMNS)
        for run in runs:
            new_lines = new_lines.join(
                self._read(run).hint("merge"), _HASH_COLUMNS, "anti"
            )
        new_run = self._write(new_lines, level=0, batches=1, buckets=buckets)

        state = {"runs": [asdict(run) for run in (*runs, new_run)]}
        storage.write_text_file(
            self._spark, f"{self._folder}/states/{version}.json", json.dumps(state)
        )
        # Including the id in the join key spreads frequent lines across tasks, avoiding skew.
        duplicates = lines.join(
            self._read(new_run).hint("merge"), [*_HASH_COLUMNS, "doc_id"], "anti"
        )
        return self._repeats.commit(duplicates, version)

    def common_repeats(self, min_documents: int) -> DataFrame:
        """Return each text's duplicates of lines found in at least ``min_documents`` documents.

        Line numbers are listed in ``dropped_lines``. A new batch can push a line over the
        threshold, so documents from earlier batches may newly appear in the result.
        """
        duplicates = self._repeats.read()
        dropped_lines = attach(
            duplicates, _common_lines(duplicates, min_documents), _HASH_COLUMNS, "semi"
        )
        return dropped_lines.groupBy("doc_id", "text_hash").agg(
            _collect_dropped_lines()
        )

    def changed_since(self, batch: int, min_documents: int) -> DataFrame:
        """Return the rows of :meth:`common_repeats` added or changed in ``batch`` or later.

        Only these texts need rewriting in a cleaned copy of the corpus: new texts with a common
        line, and earlier texts with a line that has since become common.
        """
        duplicates = self._repeats.log()
        is_new = col("version") >= batch
        dropped_lines = attach(
            duplicates, _common_lines(duplicates, min_documents), _HASH_COLUMNS, "semi"
        )
        previously_common = _common_lines(duplicates.where(~is_new), min_documents)
        return (
            attach(
                dropped_lines,
                previously_common.withColumn("was_common", lit(True)),
                _HASH_COLUMNS,
            )
            .groupBy("doc_id", "text_hash")
            .agg(
                _collect_dropped_lines(),
                bool_or(is_new | isnull("was_common")).alias("changed"),
            )
            .where("changed")
            .drop("changed")
        )

    def _compacted(self, runs: list[Run]) -> list[Run]:
        """Compact a full level 0, and any levels it would overflow, into the first that fits."""
        if sum(run.level == 0 for run in runs) < self._ratio:
            return runs
        for level in count(1):
            runs_to_merge = [run for run in runs if run.level <= level]
            batches = sum(run.batches for run in runs_to_merge)
            if batches < self._ratio ** (level + 1):
                break
        merged = self._merged(runs_to_merge, level, runs[0].buckets)
        return [*(run for run in runs if run.level > level), merged]

    def _spread_out(self, runs: list[Run]) -> list[Run]:
        """Merge all runs into one with more buckets if they exceed the target bucket size."""
        required_buckets = math.ceil(sum(run.size for run in runs) / self._bucket_bytes)
        max_buckets = get_max_buckets(self._spark)
        if not runs or min(required_buckets, max_buckets) <= runs[0].buckets:
            return runs
        level = max(1, *(run.level for run in runs))
        return [self._merged(runs, level, min(2 * required_buckets, max_buckets))]

    def _merged(self, runs: list[Run], level: int, buckets: int) -> Run:
        rows = reduce(DataFrame.union, map(self._read, runs)).repartition(
            buckets, *_HASH_COLUMNS
        )
        return self._write(rows, level, sum(run.batches for run in runs), buckets)

    def _write(self, rows: DataFrame, level: int, batches: int, buckets: int) -> Run:
        name = f"level{level}-{uuid.uuid4().hex}"
        bucketed = save_bucketed(
            rows, f"{self._folder}/runs/{name}", _HASH_COLUMNS, buckets
        )
        return Run(name, level, batches, buckets, estimate_size_bytes(bucketed))

    def _read(self, run: Run) -> DataFrame:
        path = f"{self._folder}/runs/{run.name}"
        return read_bucketed(self._spark, path, _RUN_SCHEMA, _HASH_COLUMNS, run.buckets)

    def _state(self) -> dict:
        last_version = self._repeats.last_version()
        if last_version is None:
            return {}
        return storage.read_json_file(
            self._spark, f"{self._folder}/states/{last_version}.json"
        )
