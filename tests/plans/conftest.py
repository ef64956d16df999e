import json
from pathlib import Path

import pytest

from cartlake.plans.lake import Lake
from cartlake.schemas import FEED_TABLE, SHOP_TABLES
from cartlake.sources.inbox import csv_manifest


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.under(spark, str(tmp_path))


@pytest.fixture
def deliver(lake):
    """Return a function that writes a test load (one sale, one activity class) to the inbox."""

    def write_load(day, price="58.90", response=None):
        values = {
            "order_status": "delivered",
            "customer_state": "SP",
            "customer_zip_code_prefix": "01037",
            "product_category_name": "toys",
            "shipping_limit_date": "2025-03-09 02:30:00",
            "price": price,
        }
        responses_dir = Path(lake.inbox, str(day), FEED_TABLE)
        responses_dir.mkdir(parents=True, exist_ok=True)
        default_response = json.dumps(
            [{"id": 1, "grupo": {"divisao": {"secao": {"id": "A"}}}}], indent=2
        )
        (responses_dir / "page-1.json").write_text(
            default_response if response is None else response
        )
        for table, path in csv_manifest(lake.inbox, day).items():
            columns = SHOP_TABLES[table].columns
            record = [values.get(name, "1") for name in columns]
            Path(path).write_text(f"{','.join(columns)}\n{','.join(record)}\n")

    return write_load
