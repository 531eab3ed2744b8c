"""Load sources and sinks from TOML config files, so that a deployment needs no code.

Credentials are kept out of the files. A setting or option whose name ends in ``_variable`` names the
environment variable that holds its value, as in ``password_variable = "ARCHIVE_PASSWORD"``.
"""

import os
import tomllib
from collections.abc import Mapping

from tagreel.sources.jdbc import Database
from tagreel.sources.sinks import ConnectorSink, DatabaseSink, JsonLinesSink, Sink
from tagreel.sources.tables import Folder, SplitSource

_ENV_VAR_SUFFIX = "_variable"
_NAME_MAPPING_KEYS = ("table_names", "column_names")


def source_from_file(path: str | os.PathLike) -> Folder | Database | SplitSource:
    """Load a source from a config file: a ``Database`` for ``url``, or a ``Folder`` for ``path``.

    An ``[access.<table>]`` section overrides settings for one table. If it sets its own ``url`` or ``path``, it
    inherits only the table and column name mappings, so credentials never leak to another source.
    """
    settings = _read(path)
    overrides = settings.pop("access", {})
    name_mappings = {
        key: settings[key] for key in _NAME_MAPPING_KEYS if key in settings
    }
    table_sources = {
        table: _build_source(
            (name_mappings if override.keys() & {"url", "path"} else settings)
            | override
        )
        for table, override in overrides.items()
    }
    return (
        SplitSource(_build_source(settings), table_sources)
        if table_sources
        else _build_source(settings)
    )


def target_from_file(path: str | os.PathLike) -> Sink:
    """Load a sink: a database (``url``), a folder (``json_lines``) or a connector (``format``), e.g. for an index."""
    settings = _read(path)
    if "json_lines" in settings:
        return JsonLinesSink(
            settings["json_lines"],
            settings.get("compression", JsonLinesSink.compression),
        )
    return (
        ConnectorSink(**settings)
        if "format" in settings
        else DatabaseSink(Database(**settings))
    )


def _build_source(settings: Mapping[str, object]) -> Folder | Database:
    return Database(**settings) if "url" in settings else Folder(**settings)


def _read(path: str | os.PathLike) -> dict:
    with open(path, "rb") as file:
        return _resolve_settings(tomllib.load(file))


def _resolve_settings(settings: Mapping[str, object]) -> dict:
    resolved = {}
    for name, value in settings.items():
        if name.endswith(_ENV_VAR_SUFFIX):
            resolved[name.removesuffix(_ENV_VAR_SUFFIX)] = os.environ[value]
        else:
            resolved[name] = (
                _resolve_settings(value) if isinstance(value, dict) else value
            )
    return resolved
