"""Ordinary CSV exports, times in other zones, and merges into a built table."""

from __future__ import annotations

import datetime as dt
import json
from tierscope.operators.prepare import base_rows
from tierscope.plans.merge import merge_late_payments
from tierscope.sources.extracts import read_csv_extract


def test_only_unquoted_tokens_are_null(spark, scratch):
    path = f"{scratch}/shoppers.csv"
    with open(path, "w") as f:
        f.write("customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n"
                'c1,u1,1001,"NA",NA\nc2,"u,""2""",NULL,"x,NULL,y",\n"c3",u3,1003,"",NaN\n')
    rows = {r.customer_id: tuple(r)[1:] for r in read_csv_extract(spark, path, "shoppers").collect()}
    assert rows == {"c1": ("u1", 1001, "NA", None), "c2": ('u,"2"', None, "x,NULL,y", None), "c3": ("u3", 1003, "", None)}
