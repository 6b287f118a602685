"""CSV export and load are exact inverses for any text, generated here."""

from datetime import datetime
from decimal import Decimal

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from fxledger.session import fresh_folder
from fxledger.sources import csvfiles
from fxledger.sources.tables import TXN_SCHEMA

# Generated text: any characters but control ones, with many commas, quotes,
# spaces and line breaks; also empty.
TEXT = st.text(
    alphabet=st.one_of(st.sampled_from(',"\n\r '), st.characters(blacklist_categories=("Cs", "Cc"))),
    max_size=12,
)
ROW = st.tuples(
    st.integers(min_value=-(2**63), max_value=2**63 - 1),
    TEXT,
    st.datetimes(min_value=datetime(2000, 1, 1), max_value=datetime(2100, 1, 1)),
    TEXT,
    st.integers(min_value=-(2**40), max_value=2**40),
    st.decimals(min_value=Decimal("-999999999999.99"), max_value=Decimal("999999999999.99"), places=2),
    st.one_of(st.none(), st.datetimes(min_value=datetime(2000, 1, 1), max_value=datetime(2100, 1, 1))),
)


@settings(max_examples=10, deadline=None, phases=[Phase.generate], suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=20))
def test_round_trip(spark, rows):
    data = [
        (i, t1, ts, ts.replace(microsecond=0), t2, acct, -acct, 420, t1, t2, t1 + t2, amount, dt)
        for (i, t1, ts, t2, acct, amount, dt) in rows
    ]
    df = spark.createDataFrame(data, TXN_SCHEMA)
    path = fresh_folder(spark, "test-csv-property")
    csvfiles.export_csv(df, path, max_lines_per_file=7)
    got = [tuple(r) for r in csvfiles.read_export(spark, path).collect()]
    assert sorted(got, key=str) == sorted((tuple(r) for r in df.collect()), key=str)
