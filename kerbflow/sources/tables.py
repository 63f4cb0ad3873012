"""Read a directory of stored telemetry: five stream tables, the raw message log and the routes table."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.schemas import (
    EMERGENCY,
    GPS,
    MESSAGE_SCHEMA,
    ROUTE_SCHEMA,
    STREAMS,
    TRAFFIC,
    VEHICLE,
    WEATHER,
    Stream,
)
from kerbflow.session import apply_defaults
from kerbflow.sources import files

MESSAGE_LOG = "topic_messages"
ROUTES = "routes"
SCHEMAS = {
    **{stream.dataset: stream.table_schema for stream in STREAMS},
    MESSAGE_LOG: MESSAGE_SCHEMA,
    ROUTES: ROUTE_SCHEMA,
}


class Tables:
    """Reader for the tables at ``<base_path>/<name>.parquet``, each a Parquet file or directory.

    Tables are read with explicit schemas, which avoids a schema inference job and treats timezone-naive
    timestamps as UTC. Creating an instance applies the library's SQL defaults to the session.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        apply_defaults(spark)
        self.spark = spark
        self.folder = str(base_path).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return f"{self.folder}/{name}.parquet"

    def size_in_bytes(self, *names: str) -> int:
        """Return the total on-disk size of the given tables."""
        return sum(files.size_in_bytes(self.spark, self.path(name)) for name in names)

    def read(self, name: str) -> DataFrame:
        """Read the table ``name``."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def read_stream(self, stream: Stream) -> DataFrame:
        """Read the stored records of ``stream`` as a streaming DataFrame."""
        path = files.to_stream_path(self.spark, self.path(stream.dataset))
        return self.spark.readStream.schema(stream.table_schema).parquet(path)

    def by_dataset(self) -> dict[str, DataFrame]:
        """Return all five stream tables, keyed by dataset name."""
        return {stream.dataset: self.read(stream.dataset) for stream in STREAMS}

    @property
    def vehicle(self) -> DataFrame:
        return self.read(VEHICLE.dataset)

    @property
    def gps(self) -> DataFrame:
        return self.read(GPS.dataset)

    @property
    def traffic(self) -> DataFrame:
        return self.read(TRAFFIC.dataset)

    @property
    def weather(self) -> DataFrame:
        return self.read(WEATHER.dataset)

    @property
    def emergency(self) -> DataFrame:
        return self.read(EMERGENCY.dataset)

    @property
    def routes(self) -> DataFrame:
        return self.read(ROUTES)

    @property
    def messages(self) -> DataFrame:
        return self.read(MESSAGE_LOG)
