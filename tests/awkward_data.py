"""Small edge-case input tables with ties, duplicates, nulls, unusual characters and skewed keys.

All text here, including the malformed values, is synthetic test data.
"""

import json
from datetime import date
from itertools import product
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callsift.sources.tables import SCHEMAS, table_path
from tests.support import at, make_log_row

WORDS = "rain Fall rainfall café CAFÉ straße 2² a _x モナ 𝐀𝐁 ｚｚ it's jo-jo 🙂 e\u0301e".split()
SEPARATORS = (" ", " ", " ", ", ", "\xa0", "\x1f", "\r\n", "\u2028", "\u200b", "\x85")
BLANKS = (None, "", " ", "\u3000", "123 !")
MARKUP_TEMPLATES = (
    "{}",
    "{}",
    "<p>{}</p>",
    " {}<br\n/>",
    "{} <b",
    "<>{}",
    "1 < 2 {}",
    "\ufeff{}",
)


def _text(rng: Random, max_words: int = 12) -> str:
    n_words = rng.randint(1, max_words)
    return "".join(rng.choice(WORDS) + rng.choice(SEPARATORS) for _ in range(n_words))


def _random_nullable_text(rng: Random) -> str | None:
    return rng.choice(["rain fall", "rain fall", rng.choice(BLANKS), *[_text(rng)] * 3])


def _add_skewed_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    """Duplicate a sample of rows and repeat one until it makes up about a third of the result."""
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_review_files(rng: Random) -> list[tuple]:
    folders = (
        "train/pos",
        "train/neg",
        "test/neg",
        "Train/pos",
        "train/pos/k=v",
        "x/train/pos",
    )
    names = (
        "{}.txt",
        "{} b%20+é.txt",
        "{}.txt.txt",
        "{}.TXT",
        "_{}=.txt",
        "[{}]*?:#.txt",
    )
    texts = ("", "rain", *[f"<p>\ufeff{_text(rng)}</p>" for _ in range(60)])
    return [
        (f"{folder}/{name.format(index)}", rng.choice(texts))
        for folder, name, index in product(folders, names, range(4))
    ]


def _generate_raw_reviews(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(300):
        text = _random_nullable_text(rng)
        text = text and rng.choice(MARKUP_TEMPLATES).format(text)
        name = rng.choice(("a", "B", "𝐀", "ｚ")) + str(rng.randrange(9))
        folder = rng.choice(("train/", "train/", "test/", "", "/"))
        rows.append(
            (name, text, rng.choice((0, 0, 0, 1, 1, 1, 1, -1, 10, None)), folder + name)
        )
    return _add_skewed_duplicates(rng, rows)


def _generate_labelled_reviews(rng: Random) -> list[tuple]:
    return [
        (
            f"{rng.choice('aB𝐀ｚ')}{index}",
            rng.choice(["rain fall", "", *[_text(rng, 40)] * 2]),
            int(rng.random() < 0.4),
            rng.choice(("train", "train", "train", "val", "test")),
            rng.choice(("hill", "north")),
        )
        for index in range(250)
    ]


def _generate_model_exports(rng: Random) -> list[tuple]:
    def make_payload(terms: list[str], **overrides: object) -> str:
        model = {
            "vocab": dict(
                zip(terms, rng.sample(range(len(terms)), len(terms)), strict=True)
            ),
            "idf": [rng.uniform(1, 4) for _ in terms],
            "coef": [rng.choice((-2.1, -0.7, 0, 0.9, 0.9, 1.3)) for _ in terms],
            "bias": 0.05,
            "classes": [0, 1],
        }
        return json.dumps(model | overrides)

    words = [
        "rain",
        "fall",
        "café",
        "straße",
        "2²",
        "_x",
        "モナ",
        "𝐀𝐁",
        "ｚｚ",
        "it's",
        "a",
        "jo",
    ]
    return [
        (
            "full",
            make_payload(
                [*words, "rain fall", "jo jo", "café café", 'say "x"'], extra=1
            ),
        ),
        ("compact", make_payload(words)),
        ("tiny", make_payload(words[:2])),
        ("cut_off", make_payload(words)[:-1]),
        ("trailing", make_payload(words) + "]"),
        ("listed", f"[{make_payload(words)}]"),
        ("no_bias", make_payload(words, bias=None)),
        ("short", make_payload(words, idf=[1.0])),
        ("nothing", "null"),
    ]


def _generate_call_texts(rng: Random) -> list[tuple]:
    texts = [_random_nullable_text(rng) for _ in range(400)]
    texts += ["🙂" * 10_000, "x" * 9_996 + "rain", "x " * 5_000 + "rain"]
    instances = ("hot", "hot", "hot", "b", "")
    rows = [
        (request_id, rng.choice(instances), at(rng.randrange(30) * 7_200), text)
        for request_id, text in enumerate(texts)
    ]
    return _add_skewed_duplicates(rng, [*rows, (-1, "refused only", at(0), "")])


def _generate_request_log(rng: Random) -> list[tuple]:
    rows = []
    for event_id in range(3_000):
        offset_s = rng.choice(
            (rng.randrange(400) * 300, rng.uniform(0, 120_000), 60_000)
        )
        instance = rng.choice(("hot", "hot", "hot", "hot", ' a,"b"\n', "", "down"))
        is_outage = instance == "down" or 30_000 < offset_s < 70_000
        rows.append(
            make_log_row(
                event_id,
                instance if event_id > 5 else "new",
                offset_s,
                delay=rng.choice((0, 0, 1, 600, 600.000001, 90_000)),
                latency=(
                    rng.choice((500.004, 900.0))
                    if 9e4 < offset_s < 1e5
                    else rng.random()
                ),
                error=is_outage or rng.random() < 0.04,
                prediction=rng.choice((None, *[int(rng.random() < 0.8)] * 5)),
                confidence=rng.choice((None, 0.5, rng.uniform(0.5, 1))),
                tokens=(
                    None
                    if instance == "down"
                    else rng.choice((None, 2, *range(0, 60, 3)))
                ),
            )
        )
    return _add_skewed_duplicates(rng, rows)


def _generate_eval_predictions(rng: Random) -> list[tuple]:
    def sample_label() -> int | None:
        return rng.choice((0, 0, 0, 1, 1, 1, 1, None))

    rows = [(0, date(2026, 3, 1), "other", "val", None, None, None, None, None)]
    sizes = {
        (1, "logreg"): 900,
        (1, "tuned"): 90,
        (1, "z"): 2,
        (8, "tuned"): 30,
        (8, "z"): 12,
    }
    for (day, model), size in sizes.items():
        for example_id in range(size):
            split = rng.choice(("train", "val", "test", "test"))
            fold = rng.choice((0, 1, 2, 3, 4, None)) if split == "train" else None
            score = rng.choice(
                (None, 0.0, 1.0, 0.5, 1 - rng.random() / 1e9, rng.random())
            )
            token_count = None if model == "z" else rng.choice((None, *range(9)))
            run = (date(2026, 2, day), model, split, fold)
            rows.append(
                (example_id, *run, sample_label(), sample_label(), score, token_count)
            )
    return rows


def _generate_transcript_pairs(rng: Random) -> list[tuple]:
    rows = [
        (
            clip_id,
            model,
            _random_nullable_text(rng),
            _random_nullable_text(rng),
            *rng.choices((None, 0, 1.5, 4), k=2),
        )
        for clip_id, model in product(range(60), ("base", "tuned", "quantized"))
        if rng.random() < 0.9
    ]
    return _add_skewed_duplicates(rng, rows)


def write_edge_case_tables(data_dir: str) -> None:
    """Write the edge-case input tables to ``data_dir`` as Parquet."""
    rng = Random(7)
    phrases = {
        "urgency": ("rainfall", "fall", "fall", "rain fall", "🙂"),
        "medication": ("café", "fall", "100% $1"),
        "person": ("jo", "fall"),
        "symptom": ("rain", "rain", "a\\b"),
    }
    entries = [(kind, phrase) for kind in phrases for phrase in phrases[kind]]
    templates = (
        "{p} {s}",
        "{m}",
        "{p}",
        "{p}{m}{p} 5%s",
        "{p} {s}",
        "",
        "{x} {s} {m} {p}",
    )
    tables = {
        "review_files": _generate_review_files(rng),
        "raw_reviews": _generate_raw_reviews(rng),
        "labelled_reviews": _generate_labelled_reviews(rng),
        "domain_sentences": [
            (index, "training" if index % 3 else "must_pass", _text(rng), index % 2)
            for index in range(-2, 14)
        ],
        "lexicon": [(index * 7 % 17, *entry) for index, entry in enumerate(entries)],
        "model_exports": _generate_model_exports(rng),
        "call_texts": _generate_call_texts(rng),
        "request_log": _generate_request_log(rng),
        "eval_predictions": _generate_eval_predictions(rng),
        "speech_templates": [
            (20 - 3 * index, text) for index, text in enumerate(templates)
        ],
        "audio_clips": [
            (f"synthetic/care_{name}.wav", None, None)
            for name in ("001", "02", "003_fast")
        ],
        "transcript_pairs": _generate_transcript_pairs(rng),
    }
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        columns = [list(column) for column in zip(*rows, strict=True)]
        pq.write_table(pa.table(columns, schema=schema), table_path(data_dir, name))
