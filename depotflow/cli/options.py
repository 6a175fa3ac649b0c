"""Shared CLI options and factory functions for the objects they configure."""

import json
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable
from functools import partial
from importlib import import_module
from pathlib import Path
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from depotflow.sources.credentials import Credentials
from depotflow.sources.databases import Database
from depotflow.sources.receivers import (
    FolderReceiver,
    ProcedureReceiver,
    Receiver,
    StagedReceiver,
)
from depotflow.sources.tables import Table
from depotflow.sources.topics import Broker, FolderTopic, KafkaTopic, Topic
from depotflow.sources.warehouse import Warehouse, register_table


class Option(NamedTuple):
    flag: str
    settings: dict[str, Any]


def optional(flag: str, help_text: str, **settings) -> Option:
    return Option(flag, {"help": help_text, **settings})


def required(flag: str, help_text: str, **settings) -> Option:
    required_kwargs = {"required": True} if flag.startswith("--") else {}
    return optional(flag, help_text, **required_kwargs, **settings)


def key_value_option(flag: str, help_text: str, metavar: str) -> Option:
    """Build a repeatable option that takes ``NAME=VALUE`` pairs."""

    def parse_key_value(text: str) -> tuple[str, str]:
        name, separator, value = text.partition("=")
        if not separator:
            raise ArgumentTypeError(f"expected {metavar}, not {text!r}")
        return name, value

    return optional(
        flag,
        help_text,
        action="append",
        default=[],
        type=parse_key_value,
        metavar=metavar,
    )


_LOGIN_FILE_HELP = 'a local JSON file with "user" and "password"'

WAREHOUSE_OPTIONS = [
    required("--warehouse", "the root folder of the tables"),
    optional(
        "--checkpoints", "the root folder of checkpoints, if not inside the warehouse"
    ),
    key_value_option("--location", "keep a table outside the warehouse", "TABLE=PATH"),
]
BROKER_OPTIONS = [
    optional(
        "--brokers",
        "Kafka bootstrap servers; without them a topic is a folder of messages",
    ),
    optional("--broker-login", _LOGIN_FILE_HELP),
    optional("--security-protocol", "used with a login", default=Broker.protocol),
    optional("--sasl-mechanism", "used with a login", default=Broker.mechanism),
]
DATABASE_OPTIONS = [
    required("--jdbc-url", "the database to connect to"),
    optional("--database-login", _LOGIN_FILE_HELP),
    key_value_option(
        "--jdbc-option", "a further option of Spark's JDBC source", "NAME=VALUE"
    ),
]
RECEIVER_OPTIONS = [
    optional("--receiver-folder", "deliver to this folder instead of a procedure"),
    optional(
        "--statement", "the procedure call, with one placeholder for the JSON array"
    ),
    optional(
        "--publish",
        "for an all-or-nothing delivery: what makes the chunks of a delivery id visible; "
        "--statement then stages a delivery id, a chunk id and the array",
        action="append",
    ),
    optional("--dbapi", "the DB-API module to call it with", default="psycopg2"),
    optional(
        "--connection",
        "a local JSON file with the arguments of that module's connect()",
    ),
]
DIMENSION_OPTIONS = [
    required("--dimension", "the offices: a path, catalog:NAME or jdbc:NAME"),
    optional("--jdbc-url", "the database of tables that are named jdbc:NAME"),
    *DATABASE_OPTIONS[1:],
]
TARGET_OPTIONS = [
    required("--target", "the table to replace with the result"),
    optional("--register-as", "also list it in the catalog", metavar="DATABASE.TABLE"),
]


def build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.checkpoints, dict(args.location))


def build_topic(spark: SparkSession, args: Namespace, name: str) -> Topic:
    if not args.brokers:
        return FolderTopic(spark, name)
    credentials = (
        Credentials.from_file(args.broker_login) if args.broker_login else None
    )
    broker = Broker(
        args.brokers, credentials, args.security_protocol, args.sasl_mechanism
    )
    return KafkaTopic(spark, broker, name)


def build_database(spark: SparkSession, args: Namespace) -> Database:
    credentials = (
        Credentials.from_file(args.database_login) if args.database_login else None
    )
    return Database(spark, args.jdbc_url, credentials, dict(args.jdbc_option))


def load_dimension(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the current snapshot of the office dimension."""
    scheme, _, name = args.dimension.partition(":")
    if scheme == "jdbc":
        return build_database(spark, args).read(f"SELECT * FROM {name}")
    if scheme == "catalog":
        spark.catalog.refreshTable(name)
        return spark.table(name)
    table = Table(spark, args.dimension)
    return table.read() if table.exists() else spark.read.parquet(args.dimension)


def build_sink(
    spark: SparkSession, args: Namespace
) -> Callable[[DataFrame, str], None]:
    """Build an append sink for ``--target``. Only a ``Table`` sink is idempotent per batch key."""
    scheme, _, name = args.target.partition(":")
    if scheme == "jdbc":
        return lambda df, _: build_database(spark, args).load(df, name)
    if scheme == "catalog":
        return lambda df, _: df.write.saveAsTable(name, mode="append")
    return Table(spark, args.target).append


def build_receiver(spark: SparkSession, args: Namespace) -> Receiver:
    if args.receiver_folder:
        return FolderReceiver(spark, args.receiver_folder)
    if not (args.statement and args.connection):
        raise SystemExit("Give --receiver-folder, or both --statement and --connection")
    connect_kwargs = json.loads(Path(args.connection).read_text(encoding="utf-8"))
    connect = partial(import_module(args.dbapi).connect, **connect_kwargs)
    if args.publish:
        return StagedReceiver(connect, args.statement, args.publish)
    return ProcedureReceiver(connect, args.statement)


def register_if_requested(table: Table, args: Namespace) -> None:
    if args.register_as:
        database, _, name = args.register_as.rpartition(".")
        register_table(table, database or "default", name)
