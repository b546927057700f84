"""Generators for small input tables dominated by edge cases.

All names, tweets and corrupt files are synthetic.
"""

import csv
import io
import json
import math
import random
from datetime import date, datetime, timedelta

from lakestage.feeds import REPORTS, TEMPERATURES, TWEETS

# DST starts on this date in the test session's time zone: clocks skip from 02:00 to 03:00.
DST_START_DATE = datetime(2026, 3, 8)
TABLE_HEADER = ["No", *REPORTS.header]

COMPANIES = [
    "PT Aru",
    "PT Bima",
    "PT Citra",
    "PT Dewa",
    "PT Elok",
    "PT Fajar",
    "PT Gita",
]
NAMES = [
    *COMPANIES,
    "pt. aru",
    "PT\rBIMA",
    "PT Arru",
    "PT Aur",
    "PT Dewi",
    "NA",
    "é?",
    " ",
    None,
]
BUSINESSES = [
    "Jasa angkut",
    "Jasaangkut",
    "JASA ANGKUT",
    'Sewa, "alat"',
    " Teh\t\r\n",
    "",
    None,
]
LOCATIONS = ["Jawa Timur", "Jawa", "JAWA\rBarat", "\u00a0Bali ", "İzmir", "n/a", None]
YEARS = [
    "2007",
    "2007.0",
    " 1999 ",
    "+2010.",
    "2007",
    "2007.5",
    "2147483648",
    "nan",
    None,
]
STATUSES = ["Aktif", "AKTIF", "Tidak\rAktif", "a\u212atif", None]
ASSETS = [
    "1.234",
    "1.234",
    "7",
    "-5",
    "9.223.372.036.854.775.807",
    str(2**63),
    "-",
    None,
]
UNITS = ["RIBUAN", "RIBUAN", "RIBUAN", "ribuan", "JUTAAN", "PENUH", None]
STAKES = ["100", "100.0", "50", "50", "99.9", "1e1", ".5", "0", "-0.0", "120"]
STAKES += ["51,5", "1e999", None]
RECORD_NUMBERS = [None] * 8 + [
    "1",
    "2",
    "3",
    "3.0",
    "03",
    " 4",
    "7",
    "10",
    "1e1",
    "No",
    "-0",
    "0",
]

IDS = [
    "a",
    "a",
    "A",
    " a\t",
    "007",
    "7",
    "b",
    "c",
    "d",
    " NA ",
    "NA",
    "\u2003",
    "",
    None,
]
ROOMS = ["hall", "hall", "hall", "hall ", 'Rak "B", 2', "two\r\nlines", "null", None]
SIDES = ["In", "In", "Out", "Out", " IN\u3000", "out", "İn", "both", "", None]
TEMPS = ["21.5", "21.50", " 22 ", "-0.0", "0", "3e1", "5."]
TEMPS += ["1d", "21,5", "inf", "1e400", "NaN", None]
DAY_FIRST_TIMES = [
    *["08-03-2026 02:30", "8-3-2026 2:5", "08-03-2026 \t\u00a002:30", "8-03-2026 23:59"]
    * 3,
    *["29-02-2024 0:0", "01-01-0001 00:00", "31-12-9999 23:59", "1-1-1960 10:01"],
    *["29-02-2026 10:00", "08-03-2026 24:00", "08-03-2026 10:60", "01-01-0000 00:00"],
    *["08-03-26 10:00", "2026-03-08 10:00", "08-03-2026 10:00:00", " 08-03-2026 10:00"],
    *["08-03-2026 10:00\n", "\u0668-03-2026 10:00", "N/A", None],
]
ISO_TIMES = [
    *["2026-03-08 02:30:00"] * 4,
    *[
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59",
        "2026-03-08 02:30",
        "2026-02-30 10:00:00",
    ],
    *["2026-03-08T02:30:00", "2026-03-08 02:30:60", "None", None],
]
ISO_DATES = ["2026-03-08"] * 4 + [
    "0001-01-01",
    "2026-3-8",
    "2026-02-30",
    "0000-01-01",
    "NaN",
    None,
]

HANDLES = [
    " @ana ",
    " @ana ",
    " @ANA ",
    "budi_1",
    " @cici.dodo ",
    " @eko ",
    " @é ",
    "",
    "NA",
]
WORDS = [
    "sepeda",
    "Sepeda",
    "rem",
    "ok",
    "\u212aopi",
    "#Promo",
    "#promo",
    "#a#b",
    "x#no",
    "é#ya",
]
WORDS += [
    "@ana",
    "@Budi_1",
    "@cici",
    "@toko",
    "me@mail",
    "under_score",
    "😀",
    '"a,b"',
    "\u2028",
]
USERNAMES = ["  ana ", "  ANA ", "ana", " budi ", "\u00a0cici", "dodo", "  ", None]
TWEET_TEXTS = [
    " halo ",
    " halo",
    " Halo halo rem ",
    "ab abc \u212aopi",
    "x" * 40_000,
    "",
    None,
]


def _sample_fields(rng, *choices):
    return [rng.choice(values) for values in choices]


def _random_subsidiary(rng):
    fields = (NAMES, BUSINESSES, LOCATIONS, YEARS, STATUSES, ASSETS, UNITS)
    return _sample_fields(rng, *fields, ["IDR", "IDR", "idr", "USD", None], STAKES)


def _random_subsidiary_table(rng, header):
    rows = [
        [rng.choice(RECORD_NUMBERS), *_random_subsidiary(rng)]
        for _ in range(rng.randint(0, 14))
    ]
    rows = [rng.choice([row] * 8 + [row[:3], [], [*row, "extra"]]) for row in rows]
    return {"page": rng.choice([1, 2]), "header": header, "rows": rows}


def _generate_documents(rng):
    filenames = [
        f"Laporan-{period}-{code}{revision}.pdf"
        for code in "ABCDEFG"
        for period in ("2024-IV", "2025-I", "2025-II", "2025-III")
        for revision in ("", "-r1", "-r9")
        if rng.random() < 0.5
    ]
    filenames += [
        "Laporan-2025-V-A.pdf",
        "Laporan-2025-I-A-r0.pdf",
        "_x.pdf.pdf",
        ".é 100%.pdf",
    ]
    headers = [TABLE_HEADER] * 20 + [[None] * 10, TABLE_HEADER[:9], [*TABLE_HEADER, ""]]
    for filename in filenames:
        issuer = rng.choice([*COMPANIES, "PT Lain", "?", None])
        cover = [["Kode", "X"], ["Nama Emiten", issuer], ["Nama Emiten", "PT Salah"]]
        tables = [
            {
                "page": 1,
                "header": ["Butir", "Isian"],
                "rows": rng.choice([cover] * 9 + [[]]),
            }
        ]
        for _ in range(rng.choice([2, 2, 3])):
            tables.append(_random_subsidiary_table(rng, rng.choice(headers)))
        tables.insert(
            rng.randint(0, 3), {"page": 3, "header": ["Catatan"], "rows": [["x"]]}
        )
        yield filename, tables
    unnumbered_table = {"page": 1, "header": TABLE_HEADER, "rows": [[None, "PT Aru"]]}
    max_record_no_table = {
        "page": 2,
        "header": TABLE_HEADER,
        "rows": [[str(2**63 - 1)]],
    }
    cover = {"page": 1, "header": [], "rows": [["Nama Emiten", "PT Sendiri"]]}
    yield "Laporan-2025-I-ZZ.pdf", [cover, unnumbered_table, max_record_no_table]


def _report_rows(documents):
    return [
        (filename, table_idx, row_idx, table["header"], cells)
        for filename, tables in documents
        for table_idx, table in enumerate(
            table for table in tables if table["page"] < 3
        )
        for row_idx, cells in enumerate(table["rows"])
    ]


def _random_tweet_line(rng):
    posted_at = DST_START_DATE + timedelta(
        days=rng.choice([-1, 0, 0, 1, 3]), minutes=15 * rng.randint(-4, 16)
    )
    posted_at += timedelta(seconds=rng.choice([0, 0, 0, 1]))
    timestamps = [f"[{posted_at}] "] * 12 + [
        str(posted_at),
        "[2026-02-30 10:00:00]",
        "[NA]",
        "",
        "x",
        "😀1😀",
    ]
    text = " ".join(rng.choices(WORDS, k=rng.randint(0, 4)))
    line = f"{rng.choice(timestamps)}|{rng.choice(HANDLES)}| {text}"
    return rng.choice(
        [line] * 10 + ["", " \t\x1c", "||", "no pipe", "a|b", f"{line} | more|"]
    )


def _random_csv_text(rng, header, records):
    """Return CSV text with ragged rows, blank lines, and random quoting and line endings."""
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    line_ending = rng.choice(["\n", "\r\n", "\r"])
    lines = [rng.choice(["", "", " \t"]) + line_ending] * rng.randint(0, 1)
    for fields in [
        header,
        *(rng.choice([r] * 12 + [r[:2], [*r, ""], [""]]) for r in records),
    ]:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(fields)
        lines.append(buffer.getvalue()[:-2] + line_ending * rng.choice([1, 1, 1, 2]))
    text = rng.choice(["", "", "\ufeff"]) + "".join(lines)
    return rng.choice([text, text.rstrip("\r\n"), text + " "])


def _random_raw_reading(rng):
    return _sample_fields(rng, IDS, ROOMS, DAY_FIRST_TIMES, TEMPS, SIDES)


def _random_arrival_time(rng):
    return DST_START_DATE + timedelta(days=rng.randint(0, 3), hours=2, minutes=30)


def _generate_landed_files(rng, documents):
    files = {filename: json.dumps(tables).encode() for filename, tables in documents}
    valid_header = list(TEMPERATURES.header)
    headers = [valid_header] * 3 + [
        ["id", " a\nb ", "noted_date", "", ""],
        valid_header[:4],
        [" id", *valid_header[1:]],
    ]
    for file_idx, header in enumerate(headers):
        text = _random_csv_text(
            rng, header, [_random_raw_reading(rng) for _ in range(40)]
        )
        files[f"{'_.'[file_idx % 2]}suhu {file_idx}%.csv"] = text.encode()
    for filename, line_ending in (
        ("a.txt.txt", "\n"),
        ("a.csv.txt", "\r\n"),
        ("_c:d.txt", "\r"),
    ):
        files[filename] = line_ending.join(
            _random_tweet_line(rng) for _ in range(40)
        ).encode()
    line = "[2026-03-08 02:30:00] | @é | kafé"
    files |= {
        "types.csv": b"a,b,c,d,e\n1,1,1.0,9223372036854775808,NA\n +2 ,x,2,1,\n",
        "header only.csv": ",".join(valid_header).encode(),
        "blank.csv": b"\xef\xbb\xbf \n\n",
        "latin.csv": ",".join(valid_header).encode() + b"\n1,caf\xe9,,,\n",
        "bom.txt": line.encode("utf-8-sig"),
        "wide.txt": line.encode("utf-16"),
        "cut.txt": line.encode()[:-1],
        "cut.pdf": files["_x.pdf.pdf"][:-9],
        "object.pdf": b'{"page": 1, "header": [], "rows": []}',
        "numbers.pdf": b'[{"page": 1, "header": ["a"], "rows": [[1]]}]',
        "none.pdf": b"[]",
    }
    files |= dict.fromkeys(["empty.pdf", "empty.csv", "empty.txt", ".txt"], b"")
    files |= dict.fromkeys(
        ["sub/a.txt", "A.TXT", "a.txt.tmp", "txt", "copy.txt"], files["bom.txt"]
    )
    return [
        (path, _random_arrival_time(rng), content) for path, content in files.items()
    ]


def _generate_structured_files(rng):
    records_by_feed = {
        REPORTS: [_random_subsidiary(rng) for _ in range(60)],
        TEMPERATURES: [
            _sample_fields(rng, IDS, ROOMS, ISO_TIMES, TEMPS, SIDES) for _ in range(40)
        ],
        TWEETS: [
            _sample_fields(rng, ISO_DATES, USERNAMES, TWEET_TEXTS) for _ in range(30)
        ],
    }
    files = []
    for feed, records in records_by_feed.items():
        valid_header = list(feed.header)
        null_row = "," * (len(feed.header) - 1)
        filenames = [
            "a.csv",
            "_b.csv",
            "c d.csv",
            "wide.csv",
            "old/a.csv",
            "e.CSV",
            "a.csv.bak",
        ]
        for filename in filenames:
            header = [*valid_header, "more"] if filename == "wide.csv" else valid_header
            text = _random_csv_text(rng, header, rng.choices(records, k=40))
            files.append((f"{feed.zone}/{filename}", _random_arrival_time(rng), text))
        clean_texts = [
            "",
            "a,b",
            f"{null_row}\n{null_row}1\n{null_row}1",
            f"{null_row}\n{null_row}\n{null_row}1\n{null_row}2",
        ]
        for day, text in enumerate(clean_texts):
            files.append(
                (
                    f"{feed.zone}/clean {day}.csv",
                    DST_START_DATE + timedelta(days=5 + day),
                    text,
                )
            )
    return files


def _generate_staged_readings(rng):
    temps = [
        30.0,
        30.5,
        31.0,
        35.0,
        35.0,
        45.0,
        21.5,
        0.0,
        -0.0,
        -20.0,
        math.nan,
        math.inf,
        None,
    ]
    gap_minutes = [0, 0, 1, 20, 20, 20, 59, 60, 60, 61, 120, 121, 400]
    rows, timestamp = [], DST_START_DATE - timedelta(days=16)
    for _ in range(500):
        timestamp += timedelta(
            minutes=rng.choice(gap_minutes), microseconds=rng.choice([0] * 9 + [1])
        )
        rows += [
            _sample_fields(rng, IDS, ROOMS, [timestamp], temps, SIDES) for _ in range(3)
        ]
    rows += [
        ["h", "kiln", DST_START_DATE + timedelta(minutes=50 * n), 31.0 + n, "In"]
        for n in range(40)
    ]
    rows += [
        ["r", "hall", time, 21.5, "In"] for time in (None, datetime(1960, 1, 1, 10, 1))
    ]
    return [*rows, *rows[:20], [None] * 5, [None] * 5]


def generate_tables(seed=1):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    documents = list(_generate_documents(rng))
    arrival_times = {
        name: _random_arrival_time(rng)
        for name in ("a", "B", "_c é%", "a.csv", "a.txt")
    }
    lines = [_random_tweet_line(rng) for _ in range(250)]
    dates = [
        None,
        *(
            date(2026, 3, 8) + timedelta(days=n)
            for n in (-9, -8, -2, -1, 0, 0, 6, 7, 30)
        ),
    ]
    statement_fields = (
        NAMES,
        BUSINESSES,
        LOCATIONS,
        [2007, None],
        STATUSES,
        [7, None],
        UNITS,
        ["IDR"],
    )
    return {
        "landed_files": _generate_landed_files(rng, documents),
        "structured_files": _generate_structured_files(rng),
        "report_rows": _report_rows(documents),
        "temperature_rows": [
            (f"{name}.csv", line_no, received_at, *_random_raw_reading(rng))
            for name, received_at in arrival_times.items()
            for line_no in range(1, 150)
        ],
        "tweet_lines": [
            (
                f"{name}.txt",
                line_no,
                received_at,
                rng.choice(lines) + "\n" * (line_no < 80),
            )
            for name, received_at in arrival_times.items()
            for line_no in range(1, 81)
        ],
        "tweet_labels": [
            (
                n,
                "a.txt",
                rng.randint(1, 90),
                rng.choice(["positive", "neutral", "Bad", None]),
            )
            for n in range(120)
        ],
        "financial_statement": [
            *(
                _sample_fields(
                    rng, *statement_fields, [50.0, 0.0, -0.0, math.nan, None]
                )
                for _ in range(80)
            ),
            *[[None] * 9] * 2,
        ],
        "warehouse_temperature": _generate_staged_readings(rng),
        "tweet_data": [
            _sample_fields(rng, dates, USERNAMES, TWEET_TEXTS) for _ in range(90)
        ],
    }
