"""Definitions of the three feeds, including their storage locations and target tables."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from lakestage import schemas


@dataclass(frozen=True)
class Feed:
    """Configuration for one type of landed file.

    `zone` is both the file extension and the feed's directory in each zone. `header` is the header
    row of its structured CSV files. `time_column` lets a load prune staged rows by date. Feeds
    without one specify an integer `split_column`, used to partition JDBC reads.
    """

    zone: str
    table: str
    header: tuple[str, ...]
    time_column: str | None = None
    split_column: str | None = None

    @property
    def schema(self) -> StructType:
        """The schema of the staging table."""
        return schemas.TABLES[self.table]


REPORTS = Feed(
    zone="pdf",
    table="financial_statement",
    # Column headers of a report's subsidiary tables; see `schemas` for their meanings.
    header=(
        "Nama",
        "Kegiatan Usaha",
        "Lokasi",
        "Tahun Komersil",
        "Status Operasi",
        "Jumlah Aset",
        "Satuan",
        "Mata Uang",
        "Persentase (%)",
    ),
    split_column="jumlah_aset",
)
TEMPERATURES = Feed(
    zone="csv",
    table="warehouse_temperature",
    header=("id", "room_id", "noted_date", "temp", "in_out"),
    time_column="noted_date",
)
TWEETS = Feed(
    zone="txt",
    table="tweet_data",
    header=("Date", "Username", "Tweet"),
    time_column="date",
)

# In load order.
FEEDS = (REPORTS, TEMPERATURES, TWEETS)
