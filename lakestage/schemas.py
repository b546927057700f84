"""Explicit schemas for all input and staging tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


LANDED_FILES = columns(path=STRING, modified_at=TIMESTAMP_NTZ, content=BINARY)
STRUCTURED_FILES = columns(path=STRING, modified_at=TIMESTAMP_NTZ, content=STRING)

REPORT_ROWS = columns(
    source_file=STRING,
    table_idx=INT,
    row_idx=LONG,
    header=STRING_ARRAY,
    cells=STRING_ARRAY,
)
TEMPERATURE_ROWS = columns(
    source_file=STRING,
    line_no=LONG,
    received_at=TIMESTAMP_NTZ,
    id=STRING,
    room_id=STRING,
    noted_date=STRING,
    temp=STRING,
    in_out=STRING,
)
TWEET_LINES = columns(
    source_file=STRING, line_no=LONG, received_at=TIMESTAMP_NTZ, value=STRING
)
TWEET_LABELS = columns(
    label_id=LONG, source_file=STRING, line_no=LONG, sentiment=STRING
)

FINANCIAL_STATEMENT = columns(
    nama=STRING,  # company name
    kegiatan_usaha=STRING,  # line of business
    lokasi=STRING,  # location
    tahun_komersil=INT,  # first commercial year
    status_operasi=STRING,  # operating status
    jumlah_aset=LONG,  # total assets, in units of satuan
    satuan=STRING,  # thousands or millions
    mata_uang=STRING,  # currency
    persentase=DOUBLE,  # ownership percentage
)
WAREHOUSE_TEMPERATURE = columns(
    id=STRING, room_id=STRING, noted_date=TIMESTAMP_NTZ, temp=DOUBLE, in_out=STRING
)
TWEET_DATA = columns(date=DATE, username=STRING, tweet=STRING)

TABLES = {
    "landed_files": LANDED_FILES,
    "structured_files": STRUCTURED_FILES,
    "report_rows": REPORT_ROWS,
    "temperature_rows": TEMPERATURE_ROWS,
    "tweet_lines": TWEET_LINES,
    "tweet_labels": TWEET_LABELS,
    "financial_statement": FINANCIAL_STATEMENT,
    "warehouse_temperature": WAREHOUSE_TEMPERATURE,
    "tweet_data": TWEET_DATA,
}

# Pipeline metadata and audit schemas.
ROUTED_FILES = columns(
    path=STRING,
    landed_path=STRING,
    zone=STRING,
    modified_at=TIMESTAMP_NTZ,
    delivery=LONG,
    n_bytes=LONG,
    sha256=STRING,
    is_utf8=BOOLEAN,
    csv_header=BINARY,
    piece_starts=ArrayType(LONG),
)
REDELIVERIES = columns(
    landed_path=STRING,
    modified_at=TIMESTAMP_NTZ,
    n_bytes=LONG,
    sha256=STRING,
    outcome=STRING,
    kept_path=STRING,
    kept_sha256=STRING,
)
WRITTEN_BLOCKS = columns(
    path=STRING,
    source_file=STRING,
    header_bytes=LONG,
    start=LONG,
    n_bytes=LONG,
    records_before=LONG,
)
STRUCTURED_OUTPUTS = StructType([*WRITTEN_BLOCKS, *columns(delivery=LONG)])
REJECTED_FILES = columns(path=STRING, reason=STRING)
REJECTED_RECORDS = columns(
    path=STRING,
    record_no=LONG,
    reason=STRING,
    column_name=STRING,
    bad_text=STRING,
    fields=STRING_ARRAY,
)
