"""Sheet exports; all cells are made up for the tests."""

import os
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from memberflow.sources.sheets import import_sheet_exports, read_cells
from memberflow.sources.sinks import read_published
from memberflow.sources.tables import load_table

MEMBERS = '''_seq,member_id,name,address,weight,extra
1.0,1001.0,"Ali, ""the bear""","12 Mall Road
Lahore",72,x
2,1002,  spaced  ,"   ",,x
x3,1003.5,\u06af\u0644,"","7,5",x
'''


def _export(folder, name, text):
    os.makedirs(f"{folder}/{name}")
    with open(f"{folder}/{name}/sheet.csv", "w", encoding="utf-8") as file:
        file.write(text)


def test_workbook_moves_over(spark, workdir):
    exports, out = f"{workdir}/exports", f"{workdir}/out"
    _export(exports, "members", MEMBERS)
    _export(exports, "packages", "name,price,duration\nGold,1500.50,3\nOdd,nan,1.5\n")
    tables = import_sheet_exports(spark, exports, out)
    members = {r.name: r for r in tables["members"].collect()}
    bear = members['Ali, "the bear"']
    assert (bear._seq, bear.member_id, bear.address, bear.weight, bear.phone) == (1, 1001, "12 Mall Road\nLahore", "72", None)
    assert members["  spaced  "].member_id == 1002 and members["  spaced  "].address == "   " and members["  spaced  "].weight is None
    assert members["\u06af\u0644"].member_id is None and members["\u06af\u0644"].address is None
    bad = read_published(spark, out, "members_unreadable").collect()
    assert [(r.member_id, r._seq, sorted(r.unreadable)) for r in bad] == [("1003.5", "x3", ["_seq", "member_id"])]
    assert {r.name: (r.price, r.duration) for r in tables["packages"].collect()} == {"Gold": (Decimal("1500.50"), 3), "Odd": (None, None)}
    assert tables["payments"].collect() == [] and tables["payments"].columns == load_table(spark, workdir, "payments").columns
    assert load_table(spark, exports, "members", fmt="csv").count() == 3


def test_other_read_errors_are_raised(spark):
    with pytest.raises(Exception) as error:
        read_cells(spark, "nosuchscheme://x/members", "members")
    assert not isinstance(error.value, AnalysisException) or "PATH_NOT_FOUND" not in str(error.value)
