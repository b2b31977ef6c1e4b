"""Load database settings from a YAML file to keep URLs and credentials out of the code."""

import os

import yaml
from pyspark.sql import SparkSession

from staylens.sources.stores import Database

DATABASES_CONFIG_KEY = "spark.staylens.databases"
_CONNECTION_LIMITS = ("writers", "readers")


def get_configured_database(spark: SparkSession, name: str) -> Database:
    """Return the named database from the config file set in ``spark.staylens.databases``.

    Without that setting, a single-process session gets a new embedded database for local testing.
    """
    path = spark.conf.get(DATABASES_CONFIG_KEY, None)
    return load_databases(spark, path)[name] if path else Database.embedded(spark)


def load_databases(spark: SparkSession, path: str) -> dict[str, Database]:
    """Load one database per top-level key of the YAML file.

    Each requires a ``url``; ``writers`` and ``readers`` are optional. All other keys, such as
    ``user`` and ``password``, are JDBC options. A value written as ``{env: NAME}`` is read from
    that environment variable.
    """
    with open(path, encoding="utf-8") as file:
        # Load all values as strings, or a password such as 0123 would be parsed as a number.
        sections = yaml.load(file, Loader=yaml.BaseLoader)
    databases = {}
    for name, section in sections.items():
        options = {
            key: os.environ[value["env"]] if isinstance(value, dict) else value
            for key, value in section.items()
        }
        limits = {
            key: int(options.pop(key)) for key in _CONNECTION_LIMITS if key in options
        }
        databases[name] = Database(spark, options.pop("url"), options, **limits)
    return databases
