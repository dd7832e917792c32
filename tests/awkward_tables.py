"""Small edge-case tables for tests. All rows are synthetic, including the malformed JSON."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from lmfeed.operators.ordering import STEPS_PER_BLOCK
from tests.helpers import make_arrow_table

# Timestamps span the spring-forward DST transition in the test session's time zone.
START = datetime(2025, 3, 9, 1, 30)

TEXTS = [
    None,
    "",
    " ",
    "\r\n",
    "x",
    "null",
    "Hello world",
    "a<|endoftext|>b",
    "<|endoftext|>" * 3,
    "\ufeffdef f(x):\r\n    return x + 1\r\n",
    "e\u0301 é \U0001f600 中文",
    ' "quoted", back\\slash\\',
    "\x00\x01\x1a\ttabs\t\t",
    " w" * 255,
    " w" * 256,
    " w" * 255 + "\U0001f600",
    " w" * 256 + " one ending",
    " w" * 256 + " another ending",
]
RUNS = [
    "run-main",
    "run-long",
    *(f"run-{n}" for n in range(14)),
    "run-é",
    "run-\U0001f600",
]
UNREGISTERED_RUNS = ["run-unknown"]
FOLDER_NAMES = [
    "checkpoint-7",
    "checkpoint-007",
    "checkpoint-0",
    "checkpoint-best-70",
    "checkpoint--5",
    "checkpoint-",
    "checkpoint-1.5",
    "checkpoint-final",
    "checkpoint-12 ",
    "checkpoint-12\n",
    "checkpoint-a\nb-13",
    "checkpoint-+9",
    "checkpoint-١٢",
    "checkpoint-" + "9" * 18,
    "checkpoint-" + "9" * 19,
    "Checkpoint-70",
    "manual-final",
    "manual-step0",
    "manual-step70",
    "manual-step99999",
    "manual-step-5",
    "logs",
]
LINES = [
    '{"code": "print(1)", "content": "ignored"}',
    '{"content": "only content"}',
    '{"code": null}',
    '{"code": ""}',
    '{"code": 17}',
    '{"code": "ok", "content": ["not text"]}',
    '{"Code": "other case", "meta": {"code": "nested"}}',
    '{"co\\u0064e": "escaped \\u00e9 and raw é \u2028"}',
    ' {"code": "padded"}\t',
    '{"code": "trailing"} text',
    '{"code": "two"}{"code": "objects"}',
    '{"code": "cut o',
    "{'code': 'single quotes'}",
    '[{"code": "in an array"}]',
    "{}",
    "42",
    "null",
    "",
    " \t ",
]


def generate_edge_case_rows(seed: int = 0) -> dict[str, list]:
    rng = Random(seed)
    launches, events, samples = _launch_records(rng)
    listing = _listing(rng)
    return {
        "code_files": _code_files(rng),
        "code_changes": _with_duplicates(rng, _code_changes(rng)),
        "shard_lines": _with_duplicates(rng, _shard_lines(rng)),
        "token_rows": _token_rows(rng),
        "documents": [(n, text, "en") for n, text in enumerate(TEXTS)],
        "base_models": [("small", 1024, 80), ("tiny", 64, 1)],
        "train_runs": _train_runs(rng),
        "run_launches": launches,
        "step_log": _with_duplicates(rng, events),
        "resource_samples": _with_duplicates(rng, samples),
        "output_listing": _with_duplicates(rng, listing),
        "trainer_states": _trainer_states(rng, listing),
    }


def write_tables(folder: Path, tables: dict[str, list]) -> str:
    for name, rows in tables.items():
        schema = (
            "doc_id bigint, text string, lang string" if name == "documents" else name
        )
        pq.write_table(make_arrow_table(schema, rows), folder / f"{name}.parquet")
    return str(folder)


def _with_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _random_timestamp(rng: Random, max_minutes: int) -> datetime:
    return START + timedelta(minutes=rng.randrange(max_minutes))


def _code_files(rng: Random) -> list[dict]:
    ids = [-5, 0, 1 << 60, (1 << 60) + 1, *rng.sample(range(1, 120), 75)]
    return [
        {
            "example_id": example_id,
            "split": rng.choice(["train"] * 7 + ["validation", "test", "Train"]),
            "repo_name": rng.choice(["big"] * 3 + ["small", "", None]),
            "file_path": rng.choice(["a.py", None]),
            "lang": rng.choice(["python", "Python", None]),
            "content": TEXTS[n % len(TEXTS)],
        }
        for n, example_id in enumerate(ids)
    ]


def _code_changes(rng: Random) -> list[tuple]:
    return [
        (
            change_id,
            rng.choice([3, rng.randrange(130), rng.randrange(130)]),
            _random_timestamp(rng, 3),
            rng.random() < 0.25,
            rng.choice(["train"] * 4 + ["test"]),
            rng.choice(TEXTS + TEXTS[-4:] * 3),
        )
        for change_id in range(160)
    ]


def _shard_lines(rng: Random) -> list[tuple]:
    shards = {
        "train/b.jsonl": LINES,
        "train/B 100%+.jsonl": rng.sample(LINES, 8),
        "train/_hidden.jsonl": ["one\rtwo\r", "", "\u2028 stays \x0c", ""],
        "training/a.jsonl": LINES[1:2],
        "test/body.jsonl": [
            '{"rank": 1, "body": null}',
            '{"title": "t", "body": "b", "Code": "c"}',
        ],
        "extra/numbers.jsonl": ['{"rank": 1}', "7"],
        "extra/broken.jsonl": ["{", ""],
        "extra/tokens.jsonl": [
            '{"input_ids": [1], "attention_mask": [1], "labels": [1]}'
        ],
        "extra/ids.jsonl": ['{"content": "text", "input_ids": [1]}'],
    }
    # Line numbers are widely spaced so that a single shard spans several blocks.
    return [
        (shard, 1 + n * 20_000, line)
        for shard, lines in shards.items()
        for n, line in enumerate(lines)
    ]


def _token_rows(rng: Random) -> list[tuple]:
    def maybe_corrupt(values: list) -> list | None:
        corrupted = [
            None,
            [],
            values[1:],
            *([value, *values[1:]] for value in (None, -1, -100, 2, 50257)),
        ]
        return rng.choice(corrupted) if rng.random() < 0.15 else values

    rows = []
    for example_id in range(150):
        length = rng.choice([0, 1, 2, 3, 5, 8] * 4 + [1024, 1025])
        ids = rng.choices([0, 7, 50255, 50256], k=length)
        labels = [rng.choice([token, -100]) for token in ids]
        arrays = map(maybe_corrupt, (ids, rng.choices([0, 1, 1], k=length), labels))
        rows.append((example_id, *arrays, rng.choice(["web", "Web", None])))
    return rows


def _train_runs(rng: Random) -> list[dict]:
    choices = {
        "team": ["red", "blue", None],
        "model_name": ["small"] * 4 + ["tiny", "Small "],
        "parent_run_id": [*RUNS, *UNREGISTERED_RUNS * 3, *[None] * 4],
        "dataset_id": ["code"] * 3 + ["prose"],
        "split": [None, "train", "test"],
        "cache_dir": [None, "", "default"],
        "max_length": [None, 256, 64, 65, 0, 2**31 - 1],
        "epochs": [None, None, 1, 3, 0],
        "batch_size": [None, None, 2, -1, 2**31 - 1],
        "gradient_accumulation": [None, None, 1, 0, 2**31 - 1],
        "save_steps": [None, 1, 7, 0, -50],
        "save_total_limit": [None, 1, 2, 0, 2**31 - 1],
        "logging_steps": [None, 1, 7, 0, STEPS_PER_BLOCK + 10],
        "check_every": [None, 1, 2, 5, 0],
        "memory_threshold": [None, None, 0.0, 0.3, 12.0, -1.0, nan],
        "cpu_threshold": [None, None, 80, 950, -1],
        "total_examples": [None, 0, 1001, 10**15 + 1, -4],
        "trainer_max_steps": [None, 0, 40, 502, -1],
    }
    return [
        {
            "run_id": run_id,
            "created_at": START,
            **{n: rng.choice(c) for n, c in choices.items()},
        }
        for run_id in RUNS
    ]


def _launch_records(rng: Random) -> tuple[list, list, list]:
    launches, events, samples = [], [], []
    for run_id in RUNS[:-3] + RUNS[-2:] + UNREGISTERED_RUNS:
        omit_loss = run_id != "run-main" and rng.random() < 0.2
        losses = (
            [None]
            if omit_loss
            else [None, None, 0.0, nan, inf, -inf, -1.0, 9.0, 9.0, 0.03125]
        )
        for attempt in [1, 2, 3, STEPS_PER_BLOCK + 1][: rng.randint(1, 4)]:
            # Some launches start just before a step block boundary.
            start_steps = [
                0,
                0,
                20,
                50,
                STEPS_PER_BLOCK - 25,
                64 * STEPS_PER_BLOCK - 25,
            ]
            resume_step = 0 if run_id == "run-main" else rng.choice(start_steps)
            timestamp = _random_timestamp(rng, 4)
            if rng.random() < 0.9:
                reason = rng.choice([None, "finished", "error", "out_of_memory"])
                host_and_device = rng.choice(["host-a", "host-b"]), rng.choice(
                    ["cpu", "cuda"]
                )
                launches.append(
                    (
                        run_id,
                        attempt,
                        *host_and_device,
                        timestamp,
                        resume_step,
                        None,
                        reason,
                    )
                )
            steps = list(
                range(
                    resume_step - rng.randrange(3),
                    resume_step + rng.choice([0, 2, 70, 110]),
                )
            )
            if rng.random() < 0.2:
                steps += range(
                    resume_step + 3 * STEPS_PER_BLOCK,
                    resume_step + 3 * STEPS_PER_BLOCK + 12,
                )
            for step in steps:
                gap_seconds = [1.25, 0.000001, 0, -3] * 8 + [600, 1800, 1800.000001]
                timestamp += timedelta(seconds=rng.choice(gap_seconds))
                if rng.random() < 0.9:
                    use_typical_loss = not omit_loss and rng.random() < 0.7
                    loss = rng.uniform(1, 2) if use_typical_loss else rng.choice(losses)
                    events.append((run_id, attempt, step, timestamp, loss))
                if rng.random() < 0.9:
                    metrics = (
                        rng.choice([11, 12, 29, 30, 50, 50, 0, -1, 2**62, None]),
                        rng.choice([100] * 8 + [0, -100, 2**62 + 1, None]),
                        rng.choice([10.0] * 6 + [94.9, 95.0, nan, inf, None]),
                    )
                    samples.append(
                        (run_id, attempt, step, resume_step, timestamp, *metrics)
                    )
    return launches, events, samples


def _listing(rng: Random) -> list[tuple]:
    rows = []
    for run_id in RUNS[:-1] + UNREGISTERED_RUNS:
        names = rng.sample(FOLDER_NAMES, rng.choice([1, 3, 8, 14]))
        if run_id == "run-main":
            names = [
                "checkpoint-9",
                "checkpoint-10",
                "manual-step25",
                "checkpoint-final",
            ]
        if run_id == "run-long":
            names += [f"checkpoint-{5000 * n}" for n in range(1, 60)]
        for name in names:
            is_dir = rng.random() < 0.9
            size = rng.choice([None, 0, 10**12])
            rows.append(
                (
                    run_id,
                    name,
                    is_dir,
                    f"{run_id}/{name}",
                    size,
                    _random_timestamp(rng, 40),
                )
            )
    return rows


def _trainer_states(rng: Random, listing: list[tuple]) -> list[tuple]:
    def make_log_entry() -> object:
        fields = {
            "step": rng.choice([1, 2, 3, 4, 2.0, "2", None, True]),
            rng.choice(["loss"] * 4 + ["train_loss", "Loss"]): rng.choice(
                [rng.random(), rng.random(), 0, 3, nan, inf, -inf, "NaN", None, True]
            ),
            "learning_rate": rng.choice([5e-05, 1, "fast"]),
            "epoch": rng.choice([0.5, None]),
        }
        return rng.choice([fields] * 8 + [None, 7, [fields], json.dumps(fields)])

    rows = []
    for run_id, name, _, path, *_ in rng.sample(listing, len(listing) * 4 // 5):
        digits = name.rsplit("-", 1)[-1]
        step = (
            int(digits)
            if digits.isascii() and digits.isdigit() and len(digits) < 19
            else 5
        )
        history = [make_log_entry() for _ in range(rng.randrange(7))]
        text = json.dumps(
            {
                "global_step": rng.choice(
                    [step] * 5 + [5, 5, float(step), str(step), None]
                ),
                "log_history": rng.choice([history] * 8 + [None, {"loss": 1}]),
            },
            indent=2,
        )
        malformed = [None, "", text[:-2], f"{text} x", text + text, f"[{text}]", "{}"]
        rows.append((path, run_id, rng.choice([text] * 20 + malformed)))
    return rows
