"""Jobs on members and their payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relayspark.jobs.common import load, output_root
from relayspark.operators.accounts import member_balances, stored_accounts
from relayspark.plans.payments import account_tables, run_payments_in

TABLES = ("payment_queue", "member_rows", "payment_rows", "sync_nodes")


def sync_in_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One inbound pass over queued payments and member balances, with all outputs written."""
    queue, member, payments, nodes = load(spark, data_dir, *TABLES)
    return run_payments_in(spark, output_root(spark, "sync_in_payments"), queue, member, payments, nodes)


def member_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member copy's balance, points and payments once the queued payments are applied."""
    queue, member, payments, nodes = load(spark, data_dir, *TABLES)
    root = output_root(spark, "member_accounts")
    run_payments_in(spark, root, queue, member, payments, nodes)
    tables = account_tables(spark, root, stored_accounts(member, payments))
    return member_balances(tables["member"].read(), tables["payment"].read())
