"""Match-log ingest over lines that arrive as a stream in any grouping.

Each micro-batch adds its lines to the state and re-cuts the blocks of only
the files it touched, from all of their lines so far. A block is complete
when the lines on both sides of it have arrived blank (or it starts the file)
and the file has a later non-blank line; complete blocks are parsed once and
kept. Blocks still open when the stream ends are cut from all lines then.

Block numbers, match ids and user ids depend on every earlier block, so they
are assigned when the ingest is finished, over the kept blocks, by the same
distributed numbering the batch ingest uses; the final tables equal the
batch ingest of the whole log.

State, in a folder of the shared checkpoint area (both bucketed by file, one
folder per micro-batch so a replayed batch overwrites only its own files):

* ``lines`` - every arrived line;
* ``blocks`` - parsed complete blocks, keyed by (log_file, first_line_no).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankforge.functions.numbering import number_rows
from rankforge.functions.storage import materialize
from rankforge.sources import match_log
from rankforge.sources.tables import MATCH_LOG_SCHEMA
from rankforge.streaming.state import BUCKET, bucket_of, run_to_end

# Batch id of the blocks cut when the stream ends.
FINAL_BATCH = 2**62


def _with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, bucket_of("log_file", buckets=buckets))


class LogStreamIngest:
    """Keeps arrived log lines and their complete parsed blocks in state_dir."""

    def __init__(self, spark: SparkSession, state_dir: str, buckets: int = 64):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.buckets = buckets

    @property
    def lines_path(self) -> str:
        return f"{self.state_dir}/lines"

    @property
    def blocks_path(self) -> str:
        return f"{self.state_dir}/blocks"

    def _lines(self) -> DataFrame:
        schema = T.StructType(
            MATCH_LOG_SCHEMA.fields
            + [T.StructField(BUCKET, T.IntegerType()), T.StructField("batch_id", T.LongType())]
        )
        return self.spark.read.schema(schema).parquet(self.lines_path)

    def _blocks(self, before_batch: int) -> DataFrame | None:
        """Kept blocks written by batches before before_batch, or None."""
        try:
            kept = self.spark.read.parquet(self.blocks_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return kept.where(F.col("batch_id") < F.lit(before_batch))

    def _cut_and_keep(self, lines: DataFrame, batch_id: int, complete_only: bool) -> None:
        """Cut the blocks of lines (all arrived lines of some files), keep
        the complete ones not kept before and write them for batch_id."""
        blocks = match_log.log_blocks(lines.select("log_file", "line_no", "line", "league_id"))
        blocks = blocks.withColumn("last_line_no", F.col("first_line_no") + F.col("n_lines") - 1)
        if complete_only:
            text = lines.select(
                "log_file", "line_no", (match_log.strip_text(F.col("line")) == "").alias("blank")
            )
            last_text = text.where(~F.col("blank")).groupBy("log_file").agg(
                F.max("line_no").alias("last_text_line")
            )
            after = text.select(
                "log_file", (F.col("line_no") - 1).alias("last_line_no"), F.col("blank").alias("blank_after")
            )
            before = text.select(
                "log_file", (F.col("line_no") + 1).alias("first_line_no"), F.col("blank").alias("blank_before")
            )
            blocks = (
                blocks.join(after, ["log_file", "last_line_no"], "left")
                .join(before, ["log_file", "first_line_no"], "left")
                .join(last_text, "log_file")
                .where(
                    F.coalesce(F.col("blank_after"), F.lit(False))
                    & ((F.col("first_line_no") == 1) | F.coalesce(F.col("blank_before"), F.lit(False)))
                    & (F.col("last_text_line") > F.col("last_line_no"))
                )
            )
        kept = self._blocks(batch_id)
        if kept is not None:
            blocks = blocks.join(kept.select("log_file", "first_line_no"), ["log_file", "first_line_no"], "left_anti")
        # The parse numbers nothing; first_line_no stands in for the block
        # number until the ingest is finished.
        parsed = match_log.parse_blocks(
            blocks.select("log_file", F.col("first_line_no").alias("block_no"), "first_line_no", "n_lines", "lines")
        ).withColumnRenamed("block_no", "first_line_no")
        _with_bucket(parsed, self.buckets).write.mode("overwrite").partitionBy(BUCKET).parquet(
            f"{self.blocks_path}/batch_id={batch_id}"
        )

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Keep the batch's lines, then keep the blocks they complete."""
        fresh = materialize(_with_bucket(batch.select(*MATCH_LOG_SCHEMA.fieldNames()), self.buckets))
        fresh.write.mode("overwrite").partitionBy(BUCKET).parquet(f"{self.lines_path}/batch_id={batch_id}")
        files = materialize(fresh.select("log_file", BUCKET).distinct())
        touched = [r[0] for r in files.select(BUCKET).distinct().collect()]
        if not touched:
            return
        lines = (
            self._lines().where(F.col(BUCKET).isin(touched)).where(F.col("batch_id") <= F.lit(batch_id))
            .join(files.select("log_file"), "log_file", "left_semi")
        )
        self._cut_and_keep(lines, batch_id, complete_only=True)

    def flush(self) -> None:
        """The stream has ended: keep every block still open, from all lines
        of the files that have one."""
        lines = self._lines()
        text_lines = lines.where(match_log.strip_text(F.col("line")) != "").groupBy("log_file").agg(
            F.count(F.lit(1)).alias("n_text")
        )
        kept = self._blocks(FINAL_BATCH)
        if kept is not None:
            covered = kept.groupBy("log_file").agg(F.sum("n_lines").alias("n_kept"))
            text_lines = text_lines.join(covered, "log_file", "left").where(
                F.col("n_text") > F.coalesce(F.col("n_kept"), F.lit(0))
            )
        open_files = materialize(text_lines.select("log_file"))
        self._cut_and_keep(lines.join(open_files, "log_file", "left_semi"), FINAL_BATCH, complete_only=False)

    def parsed(self) -> DataFrame:
        """Every kept block with its block number in its file."""
        kept = self.spark.read.parquet(self.blocks_path).drop("batch_id", BUCKET)
        chunk = F.floor((F.col("first_line_no") - 1) / F.lit(match_log.CHUNK_LINES))
        numbered = number_rows(
            kept.withColumn("_chunk", chunk), "block_no",
            group_cols=["log_file"], bucket_orders=[F.col("_chunk")], bucket_cols=["_chunk"],
            row_orders=[F.col("first_line_no")],
        )
        return numbered.withColumn("block_no", F.col("block_no").cast("long")).drop("_chunk", "first_line_no")

    def finish(self, out: str | None = None) -> dict[str, DataFrame]:
        """Flush open blocks and run the numbering; with out, write the
        rejects, matches, player_results and players tables there."""
        self.flush()
        lines = self._lines()
        parts = match_log.ingest(materialize(self.parsed()), match_log.file_leagues(lines), keep=materialize)
        if out:
            out = out.rstrip("/")
            parts["rejects"].write.mode("overwrite").parquet(f"{out}/log_rejects")
            parts["matches"].write.mode("overwrite").parquet(f"{out}/matches")
            parts["results"].write.mode("overwrite").parquet(f"{out}/player_results")
            parts["users"].write.mode("overwrite").parquet(f"{out}/players")
        return parts

    def run(self, lines_stream: DataFrame, checkpoint_location: str, out: str | None = None) -> DataFrame:
        """Consume every available micro-batch, finish, and return one row
        per accepted player line with its game and ids."""
        run_to_end(lines_stream, self.process_batch, checkpoint_location, "log_stream_ingest")
        return self.finish(out)["rows"]
