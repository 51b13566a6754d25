"""Tests that the archive column audit accounts for every non-empty cell. The malformed values are synthetic."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from basketwatch.plans.archives import audit_archive_columns
from tests.comparing import assert_rows_equal
from tests.support import collect_sorted_tuples, write_files


def test_audit_matches_hand_computed_results(spark, tmp_path, output):
    header = 'ETF_Ticker,"Holding_Ticker",Shares,Sector, shares ,Market_Value'
    files = {
        "a.csv": f'{header}\nF,A,1,Energy,1,5\nF,B,"1,200",,,inf\nF,C\nF,D,x,x,x,x,too many\n',
        "b.csv": f"{header}\nG,,n/a,,,7\n",
        "header_only.csv": "etf_ticker,holding_ticker\n",
        "unreadable.csv": "a,b\n1,2\n",
    }
    audit_df = audit_archive_columns(
        spark, write_files(tmp_path / "csv", files), output
    )
    assert set(collect_sorted_tuples(audit_df, "layout", "files", "row_count")) == {
        (header, 2, 4)
    }
    with_basenames_df = audit_df.withColumn(
        "first_lost_path", F.substring_index("first_lost_path", "/", -1)
    )
    assert_rows_equal(
        with_basenames_df.drop("layout", "files", "row_count"),
        [
            (1, "ETF_Ticker", "etf_ticker", "used", 4, 0, None, None),
            (2, "Holding_Ticker", "holding_ticker", "used", 3, 0, None, None),
            (3, "Shares", "shares", "used", 3, 2, "a.csv", 2),
            (4, "Sector", None, "unknown", 1, 1, "a.csv", 1),
            (5, " shares ", "shares", "shadowed", 1, 1, "a.csv", 1),
            (6, "Market_Value", "market_value", "used", 3, 1, "a.csv", 2),
            *(
                (None, None, name, "absent", 0, 0, None, None)
                for name in ("row_no", "holding_name", "weight_percent")
            ),
        ],
    )
    assert [entry.name for entry in Path(output).iterdir()] == ["reports"]


def test_rejects_unknown_archive_kind(spark, tmp_path):
    with pytest.raises(ValueError, match="cleaned, snapshot, ledger"):
        audit_archive_columns(spark, str(tmp_path), kind="quotes")
