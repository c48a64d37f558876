"""Job configuration: the data source, the tables to ingest and the target data lake."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any, Self

from pyspark.sql import SparkSession

from salesloom import schemas
from salesloom.sources.database import Database
from salesloom.sources.lake import Lake
from salesloom.sources.tables import ParquetFolder


class SettingsError(ValueError):
    """The settings file is incomplete or inconsistent."""


@dataclass(frozen=True)
class SourceTable:
    """A table's name in the source system and the column renames to apply on read."""

    source: str
    renames: Mapping[str, str] = field(default_factory=dict)


def _default_source_tables() -> dict[str, SourceTable]:
    return {name: SourceTable(name) for name in schemas.CORE_TABLES}


@dataclass(frozen=True)
class Settings:
    source: ParquetFolder | Database
    lake: Lake
    tables: Mapping[str, SourceTable] = field(default_factory=_default_source_tables)
    spark_conf: Mapping[str, Any] = field(default_factory=dict)
    log_level: str = "INFO"
    log_file: str | None = None

    @classmethod
    def load(cls, path: str | Path) -> Self:
        """Read a TOML file laid out like `settings.example.toml`."""
        try:
            return cls._from_sections(
                **tomllib.loads(Path(path).read_text(encoding="utf-8"))
            )
        except (OSError, TypeError, ValueError) as error:
            raise SettingsError(f"{path}: {error}") from error

    @classmethod
    def trial(cls, spark: SparkSession, data_dir: str) -> Self:
        """Return settings that read Parquet from `data_dir` and write to a new scratch lake."""
        return cls(ParquetFolder(data_dir), Lake.scratch(spark))

    @classmethod
    def _from_sections(cls, **sections: dict[str, Any]) -> Self:
        if missing := {"source", "lake"} - sections.keys():
            raise ValueError(f"missing sections {sorted(missing)}")
        if unknown := sections.keys() - {
            "source",
            "lake",
            "tables",
            "spark",
            "logging",
        }:
            raise ValueError(f"unknown sections {sorted(unknown)}")
        tables = {
            name: SourceTable(**{"source": name, **table_config})
            for name, table_config in sections.get("tables", {}).items()
        }
        return cls(
            source=_build_source(**sections["source"]),
            lake=Lake.under(**sections["lake"]),
            tables=tables or _default_source_tables(),
            spark_conf=sections.get("spark", {}),
            **{
                f"log_{key}": value
                for key, value in sections.get("logging", {}).items()
            },
        )


def _build_source(
    password_env: str | None = None, **options: Any
) -> ParquetFolder | Database:
    if ("folder" in options) == ("url" in options):
        raise ValueError("[source] needs either a folder or a url")
    if "folder" in options:
        return ParquetFolder(**options)
    if password_env:
        if password_env not in os.environ:
            raise ValueError(f"the environment variable {password_env} is not set")
        options.setdefault("properties", {})["password"] = os.environ[password_env]
    return Database(**options)
