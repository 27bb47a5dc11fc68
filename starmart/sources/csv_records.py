"""Split CSV files into records in parallel, even when quoted fields span multiple lines.

Spark reads a multiline CSV file in one task, because a reader starting mid-file cannot tell whether
it is inside quotes. Plain text is splittable, though. Each line is evaluated for both quote states,
giving a transition that preserves, resets or toggles the state. These compose into one transition
per split. Each split numbers its records for both possible initial states, and a summary table of
the splits then resolves the actual state.
"""

import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from starmart.errors import InputError
from starmart.functions.csv_fields import QUOTED_CONTENT_PATTERN, ends_inside_quotes
from starmart.operators.numbering import decode_path
from starmart.operators.shaping import named
from starmart.runtime import materialize, materialize_by
from starmart.sources.files import read_first_bytes

_FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"|(?!"))[^,\r\n]*+'
_FIRST_RECORD_PATTERN = re.compile(
    rf"[\r\n]*+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(\r?\n|\r|\Z)"
)
_HEADER_MISMATCH_MESSAGE = "the files of one CSV input must have the same header"
_INITIAL_READ_BYTES = 1 << 14


@dataclass(frozen=True)
class CsvText:
    """The raw ``lines`` of a CSV input and the ``header`` that every file must start with.

    Records end in LF or CRLF, or in CR if the first header does. Empty lines are skipped.
    """

    lines: DataFrame
    header: str
    line_end: str

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "CsvText":
        try:
            files = sorted(spark.read.text(path).inputFiles())
        except AnalysisException:
            files = []
        for file in files:
            header, line_end = _read_first_record(spark, file)
            if header:
                return cls(spark.read.text(path, lineSep=line_end), header, line_end)
        raise InputError(f"no CSV input at {path}")

    def records(self) -> DataFrame:
        """Return the raw text of each record as ``value``, excluding headers.

        If every record is a single line, this is a scan in file order. Otherwise the result also
        has a 1-based ``position`` column.
        """
        if self._has_a_record_per_line():
            return self.lines.select(_strip_trailing_cr()).filter(
                ~F.col("value").isin("", self.header)
            )
        lines = _add_record_numbers(self._placed(F.col("value")))
        sorted_lines = F.sort_array(F.collect_list(F.struct("order", "value")))["value"]
        record_aggs = {
            "value": F.array_join(sorted_lines, self.line_end),
            "position": F.max("position"),
        }
        multiline_records = (
            lines.filter("is_part").groupBy("file", "number").agg(*named(record_aggs))
        )
        is_data = (
            F.when(F.col("is_part") | (_strip_trailing_cr() == ""), False)
            .when(F.col("number") > 0, True)
            .when(_strip_trailing_cr() == self.header, False)
            .otherwise(F.raise_error(_HEADER_MISMATCH_MESSAGE))
        )
        records = lines.unionByName(multiline_records, allowMissingColumns=True).filter(
            is_data
        )
        return records.select("position", _strip_trailing_cr())

    def _placed(self, value: Column, file_filter: Column | str = "true") -> DataFrame:
        return self.lines.filter(file_filter).select(
            value,
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("order"),
        )

    def _has_a_record_per_line(self) -> bool:
        """Return whether no record spans lines and each file has the header only as its first line."""
        first_file, *other_files = sorted(self.lines.inputFiles())
        if not other_files or b'"' not in read_first_bytes(
            self.lines.sparkSession, first_file, _INITIAL_READ_BYTES
        ):
            return self._is_plain(F.lit(True))
        # The input uses quotes, so checking the first file alone may avoid scanning the rest.
        in_first_file = F.col("_metadata.file_name") == first_file.rpartition("/")[2]
        return self._is_plain(in_first_file) and self._is_plain(~in_first_file)

    def _is_plain(self, file_filter: Column) -> bool:
        is_header = F.col("value") == self.header
        in_first_split = F.col("split") == 0
        lines = self._placed(_strip_trailing_cr(), file_filter)
        first_line_id = F.min(F.when(in_first_split, F.col("order")))
        first_header_id = F.min(F.when(in_first_split & is_header, F.col("order")))
        is_plain = (
            F.coalesce(first_line_id == first_header_id, F.lit(False))
            & (F.count_if(is_header) == 1)
            & ~F.bool_or(ends_inside_quotes(F.col("value")))
        )
        file_checks = (
            lines.filter(F.col("value") != "")
            .groupBy("file")
            .agg(is_plain.alias("is_plain"))
        )
        return file_checks.filter("NOT is_plain").isEmpty()


def _read_first_record(spark: SparkSession, file: str) -> tuple[str, str]:
    """Return a file's first record (empty if none) and the last character of its line ending."""
    n_bytes = _INITIAL_READ_BYTES
    while True:
        prefix = read_first_bytes(spark, file, n_bytes)
        text = prefix.decode("utf-8-sig", "replace")
        at_eof = len(prefix) < n_bytes
        if (match := _FIRST_RECORD_PATTERN.match(text)) and (
            at_eof or match.end() < len(text)
        ):
            return match[1], match[2][-1:] or "\n"
        if at_eof:
            raise InputError(f"a quote in the header of {file} never closes")
        n_bytes *= 4


def _strip_trailing_cr() -> Column:
    return F.rtrim("value", F.lit("\r")).alias("value")


def _add_record_numbers(lines: DataFrame) -> DataFrame:
    """Add each line's record ``number`` within its file and ``position`` across the input.

    ``is_part`` flags lines that belong to a multiline record.
    """
    marked_lines = materialize_by(_mark_boundaries_per_quote_state(lines), "at_seam")

    def resolve_column(name: str) -> Column:
        return F.when(F.col("entry") == 1, F.col(f"{name}_1")).otherwise(
            F.col(f"{name}_0")
        )

    file_window = Window.partitionBy("file").orderBy("split")
    global_window = Window.orderBy(decode_path(F.col("file")), "split")
    record_counts = named(
        {
            f"ends_{state}": F.col(f"ended_{state}") + F.col(f"ends_{state}")
            for state in (0, 1)
        }
    )
    split_summaries = marked_lines.filter("at_seam AND is_last").select(
        "file", "split", "flips", "resets", *record_counts
    )
    has_unclosed_quote = (F.col("flips") == 1) & F.lead("split").over(
        file_window
    ).isNull()
    quote_error = F.raise_error(F.format_string("a quote in %s never closes", "file"))
    entry_state = F.when(has_unclosed_quote, quote_error).otherwise(
        F.lag("flips", default=0).over(file_window)
    )
    has_header = (F.col("in_file") == 0) & (resolve_column("ends") > 0)
    running_record_count = F.sum(resolve_column("ends") - has_header.cast("int")).over(
        global_window
    )
    split_offsets = (
        _accumulate_state_transitions(split_summaries.repartition(1), file_window)
        .withColumn("entry", entry_state)
        .withColumn(
            "in_file",
            F.sum(resolve_column("ends")).over(file_window) - resolve_column("ends"),
        )
        .select(
            "file",
            "split",
            "entry",
            "in_file",
            (running_record_count - resolve_column("ends")).alias("in_input"),
        )
    )
    return marked_lines.join(materialize(split_offsets), ["file", "split"]).withColumns(
        {
            "number": F.col("in_file") + resolve_column("ended"),
            "position": F.col("in_input") + resolve_column("ended") + 1,
            "is_part": F.col("at_seam") & resolve_column("is_part"),
        }
    )


def _mark_boundaries_per_quote_state(lines: DataFrame) -> DataFrame:
    """Mark record boundaries for both possible initial quote states of each split.

    ``ends`` flags a record's last line, ``is_part`` flags lines of a multiline record, and
    ``ended`` counts the records completed earlier in the split. These columns are suffixed with 0
    for a split that starts outside quotes and 1 for a split that starts inside.

    ``at_seam`` flags lines that may belong to a multiline record or end their split (``is_last``).
    Only those lines are needed to summarize splits and reassemble records.
    """
    # Preserve the input partitioning. Hash partitioning would assign several splits to some tasks.
    n_partitions = lines.rdd.getNumPartitions()
    lines = lines.withColumn("task", F.spark_partition_id()).repartitionById(
        n_partitions, "task"
    )
    split_window = Window.partitionBy("task", "file", "split").orderBy("order")
    value = F.col("value")
    state_from_unquoted = ends_inside_quotes(value)
    state_from_quoted = ~value.contains('"') | ends_inside_quotes(
        F.concat(F.lit('"'), value)
    )
    transitions = {
        "flips": state_from_unquoted.cast("int"),
        "resets": state_from_unquoted == state_from_quoted,
    }
    boundary_columns = {"is_last": F.lead("order").over(split_window).isNull()}
    for entry_state in (0, 1):
        in_quotes = F.col("flips") != F.when(F.col("resets"), 0).otherwise(entry_state)
        ends_record = (~in_quotes & (_strip_trailing_cr() != "")).cast("int")
        boundary_columns |= {
            f"ends_{entry_state}": ends_record,
            f"ended_{entry_state}": F.sum(ends_record).over(split_window) - ends_record,
            f"is_part_{entry_state}": in_quotes
            | F.lag(in_quotes, default=bool(entry_state)).over(split_window),
        }
    marked_lines = _accumulate_state_transitions(
        lines.withColumns(transitions), split_window
    ).withColumns(boundary_columns)
    return marked_lines.withColumn(
        "at_seam", F.col("is_last") | F.col("is_part_0") | F.col("is_part_1")
    )


def _accumulate_state_transitions(
    transitions: DataFrame, window: WindowSpec
) -> DataFrame:
    """Compose the quote state transitions over ``window``, up to and including each row.

    A transition optionally ``resets`` the state, then optionally ``flips`` it.
    """
    total_flips = F.col("total_flips")
    flips_before_reset = F.when(F.col("resets"), total_flips - F.col("flips"))
    flips_before_last_reset = F.last(flips_before_reset, ignorenulls=True).over(window)
    flip_parity = (total_flips - F.coalesce(flips_before_last_reset, F.lit(0))) % 2
    with_totals = transitions.withColumn("total_flips", F.sum("flips").over(window))
    return with_totals.withColumns(
        {"flips": flip_parity, "resets": flips_before_last_reset.isNotNull()}
    ).drop(total_flips)
