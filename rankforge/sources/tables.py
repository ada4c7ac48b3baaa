"""Typed base tables of the match store and the plain-file connectors.

Every table has a declared schema, so reads never infer types; a folder of
Parquet files (one per table) is the native store, CSV is the exchange format.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MATCHES_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("league_id", T.LongType()),
        T.StructField("duration_sec", T.LongType()),
        T.StructField("radiant_kills", T.LongType()),
        T.StructField("dire_kills", T.LongType()),
        T.StructField("radiant_won", T.BooleanType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("net_worth", T.LongType()),
        T.StructField("kill", T.LongType()),
        T.StructField("death", T.LongType()),
        T.StructField("assist", T.LongType()),
        T.StructField("match_id", T.LongType()),
        T.StructField("is_radiant", T.BooleanType()),
        T.StructField("pos", T.LongType()),
        T.StructField("hero_id", T.LongType()),
        T.StructField("league_id", T.LongType()),
    ]
)

PLAYERS_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("name", T.StringType())]
)

HEROES_SCHEMA = T.StructType(
    [T.StructField("hero_id", T.LongType()), T.StructField("name", T.StringType())]
)

MATCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("league_id", T.LongType()),
    ]
)

LOBBIES_SCHEMA = T.StructType(
    [
        T.StructField("lobby_id", T.LongType()),
        T.StructField("league_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
)

PARTIES_SCHEMA = T.StructType(
    [
        T.StructField("lobby_id", T.LongType()),
        T.StructField("party_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
)

SCHEMAS = {
    "matches": MATCHES_SCHEMA,
    "player_results": RESULTS_SCHEMA,
    "players": PLAYERS_SCHEMA,
    "heroes": HEROES_SCHEMA,
    "match_log": MATCH_LOG_SCHEMA,
    "lobbies": LOBBIES_SCHEMA,
    "parties": PARTIES_SCHEMA,
}

# Type words of the external schema files (column_name,type per line).
SCHEMA_FILE_TYPES = {
    "long": T.LongType(),
    "string": T.StringType(),
    "bool": T.BooleanType(),
    "dttm": T.TimestampNTZType(),
    "date": T.DateType(),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of the store with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class MatchStore:
    """The seven base tables of one store folder, read lazily."""

    spark: SparkSession
    folder: str

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def matches(self) -> DataFrame:
        return self._read("matches")

    @cached_property
    def results(self) -> DataFrame:
        return self._read("player_results")

    @cached_property
    def players(self) -> DataFrame:
        return self._read("players")

    @cached_property
    def heroes(self) -> DataFrame:
        return self._read("heroes")

    @cached_property
    def match_log(self) -> DataFrame:
        return self._read("match_log")

    @cached_property
    def lobbies(self) -> DataFrame:
        return self._read("lobbies")

    @cached_property
    def parties(self) -> DataFrame:
        return self._read("parties")


def read_csv_table(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header row; every column stays a string (no inference)."""
    return spark.read.csv(path, header=True, inferSchema=False)


def schema_from_rows(rows: list[tuple[str, str]]) -> T.StructType:
    """Build a nullable StructType from (column_name, type word) pairs."""
    return T.StructType(
        [T.StructField(name, SCHEMA_FILE_TYPES[kind.strip()], True) for name, kind in rows]
    )


def load_typed_table(
    spark: SparkSession, schema_path: str, data_path: str | None = None
) -> DataFrame:
    """Type a table from its schema file; with no data path the table is empty.

    The schema file is tiny (one line per column), so it is the one thing read
    to the driver.
    """
    spec = read_csv_table(spark, schema_path).collect()
    schema = schema_from_rows([(r["column_name"], r["type"]) for r in spec])
    if data_path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).csv(data_path, header=True)


# Timestamps in exchanged CSV keep their microseconds.
_CSV_TIME = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def export_table(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Dump a table as headerless CSV; one file only on request."""
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").option("timestampNTZFormat", _CSV_TIME).csv(path, header=False)


def import_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headerless CSV back with a declared schema."""
    return spark.read.schema(schema).option("timestampNTZFormat", _CSV_TIME).csv(path, header=False)


def write_report(df: DataFrame, path: str) -> None:
    """Overwrite a folder of tab-separated files with a header row."""
    df.write.mode("overwrite").csv(path, sep="\t", header=True)
