"""CSV snapshot texts parsed back into records."""

import csv
import io

from gaugeworks.sources import csv_snapshots as CS
from gaugeworks.schema import READING_FIELDS

HEADER = ",".join(READING_FIELDS)


def _line(**kw):
    vals = {f: "" for f in READING_FIELDS}
    vals.update(kw)
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow([vals[f] for f in READING_FIELDS])
    return buf.getvalue()


# Made up for the tests: quotes, line breaks, broken and very long records.
FILES = [
    (1, "\ufeff" + HEADER + "\r\n" + _line(codVar="70000.0", descricao='a, "b"\nc') + "\r\n"
     + _line(valorConv="1.5", estacao="Estação") + "\r\n" + '70000.0,HistTotal,"cut'),
    (2, HEADER + "\n" + _line(tag="first") + "\n1,2,3\n\n" + _line(tag="third", descricao="x" * 200_000) + "\n"),
    (3, HEADER + "\n"),
    (4, ""),
    (5, None),
]


def test_records_keep_their_number_and_rejected_ones_are_counted(spark):
    exports = spark.createDataFrame(FILES, "export_id long, content string")
    rows, rejected = CS.csv_scan(exports)
    got = {(r.export_id, r.line_no): r for r in rows.collect()}
    assert set(got) == {(1, 1), (1, 2), (2, 1), (2, 3)}
    assert got[1, 1].codVar == 70000.0 and got[1, 1].descricao == 'a, "b"\nc' and got[1, 1].estacao is None
    assert got[1, 2].valorConv == 1.5 and got[1, 2].estacao == "Estação"
    assert got[2, 1].tag == "first" and got[2, 3].tag == "third" and len(got[2, 3].descricao) == 200_000
    assert {r.export_id: r.rejected for r in rejected.collect()} == {1: 1, 2: 1, 3: 0, 4: 0, 5: 0}


def test_codes_back_to_text(spark, small):
    exports = spark.read.parquet(f"{small}/csv_exports.parquet")
    rows, _rej = CS.csv_to_landing(exports, "2025-07-01 12:00:00")
    codes = [r.codVar for r in rows.select("codVar").collect() if r.codVar is not None]
    assert codes and all(not c.endswith(".0") for c in codes)
    assert rows.schema == __import__("gaugeworks.schema", fromlist=["x"]).LANDING_SCHEMA
