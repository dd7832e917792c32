"""Read and write dataset cards: READMEs whose YAML front matter maps splits to data files."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from lmfeed.sources import files

CARD_FILE = "README.md"
# When publishing, this marker is written before the data and the card is written after it.
NEEDS_CARD_FILE = "_NEEDS_CARD"

_FRONT_MATTER_PATTERN = re.compile(r"(?ms)\A\s*---[ \t]*\r?\n(.*?)^---[ \t]*\r?$")

type SplitFiles = Mapping[str, str | Sequence[str]]


@dataclass(frozen=True)
class DatasetCard:
    """File patterns and optional row counts for each split."""

    patterns: dict[str, list[str]]
    rows: dict[str, int] = field(default_factory=dict)
    recipe: str | None = None  # fingerprint of a dataset published by this library

    @classmethod
    def of(cls, split_files: SplitFiles) -> DatasetCard:
        return cls(
            {split: _as_list(patterns) for split, patterns in split_files.items()}
        )

    def text(self, description: str) -> bytes:
        """Render the card as a README with YAML front matter."""
        data_files = [
            {"split": split, "path": paths} for split, paths in self.patterns.items()
        ]
        split_info = [
            {"name": split, "num_examples": count} for split, count in self.rows.items()
        ]
        metadata = {
            "configs": [{"config_name": "default", "data_files": data_files}],
            "dataset_info": {"splits": split_info},
            "recipe": self.recipe,
        }
        return f"---\n{_import_yaml().safe_dump(metadata, sort_keys=False)}---\n\n{description}\n".encode()


def read_card(
    spark: SparkSession, folder: str, config: str | None = None
) -> DatasetCard | None:
    """Read the card in ``folder``. Return None if it is missing or declares no data files."""
    path = files.join(folder, CARD_FILE)
    content = files.read_bytes(spark, path) if files.exists(spark, path) else b""
    return parse_card(content.decode("utf-8-sig", errors="replace"), config)


def parse_card(text: str, config: str | None = None) -> DatasetCard | None:
    """Parse the splits of ``config``, or of the default or only configuration if omitted.

    Files listed without a split are assigned to ``train``. Raises ``ValueError`` if the front
    matter is invalid or the configuration is ambiguous.
    """
    match = _FRONT_MATTER_PATTERN.match(text)
    metadata = _parse_front_matter(match[1]) if match else {}
    configs = {
        cfg.get("config_name", "default"): cfg
        for cfg in _as_list(metadata.get("configs"))
    }
    if not configs and config is None:
        return None
    defaults = [
        name for name, cfg in configs.items() if cfg.get("default") in ("true", "True")
    ]
    name = (
        config or (defaults or (list(configs) if len(configs) == 1 else ["default"]))[0]
    )
    if name not in configs:
        raise ValueError(f"choose one of the card's configurations {sorted(configs)}")
    if "data_files" not in configs[name]:
        if len(configs) > 1 or "data_dir" in configs[name]:
            raise ValueError(
                f"configuration {name!r} lists no files; load its own folder instead"
            )
        return None

    data_files, patterns = configs[name]["data_files"], {}
    if isinstance(data_files, dict) and "path" not in data_files:
        data_files = [
            {"split": split, "path": globs} for split, globs in data_files.items()
        ]
    for item in _as_list(data_files):
        item = item if isinstance(item, dict) else {"path": item}
        paths = (
            files.join(configs[name].get("data_dir", ""), p)
            for p in _as_list(item["path"])
        )
        patterns.setdefault(item.get("split", "train"), []).extend(paths)
    row_counts = {
        split["name"]: int(split["num_examples"])
        for dataset_info in _as_list(metadata.get("dataset_info"))
        if dataset_info.get("config_name", "default") == name
        for split in _as_list(dataset_info.get("splits"))
        if split.get("num_examples", "").isdigit()
    }
    return DatasetCard(patterns, row_counts, metadata.get("recipe"))


def _parse_front_matter(front_matter: str) -> dict:
    """Parse YAML with all scalars as strings, preserving split names like ``no`` or ``2024``."""
    yaml = _import_yaml()
    try:
        parsed = yaml.load(front_matter, yaml.BaseLoader)
    except yaml.YAMLError as error:
        raise ValueError(f"the card's header is not valid YAML: {error}") from error
    return parsed if isinstance(parsed, dict) else {}


def _as_list(value: object) -> list:
    if not value:
        return []
    return [value] if isinstance(value, str | dict) else list(value)


def _import_yaml():
    try:
        import yaml
    except ModuleNotFoundError as error:
        raise RuntimeError("reading and writing dataset cards needs PyYAML") from error
    return yaml
