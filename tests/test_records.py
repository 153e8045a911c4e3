import urllib.parse

import pytest
from pyspark.sql import functions as F
from kestrel.plans import records_sql as sql
from kestrel.plans import sales, sales_sql
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("run,query", [
    (sales.run_validate_types, sales_sql.VALIDATED_DETAIL_LINES_SQL),
])
def test_matches_reference_sql(spark, mid_dir, run, query):
    assert_matches_sql(run(spark, mid_dir), query, mid_dir)


def _java_form_encode(s):
    out = []
    for b in s.encode("utf-8"):
        c = chr(b)
        if c.isascii() and (c.isalnum() or c in ".-*_"):
            out.append(c)
        elif c == " ":
            out.append("+")
        else:
            out.append("%%%02X" % b)
    return "".join(out)
