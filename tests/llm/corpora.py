"""Small synthetic corpora for the tests."""

import random

# Extra columns whose names collide with the operators' internal columns or need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "record",
    "key",
    "hash",
    "size",
    "count",
    "length",
    "draw",
    "group",
    "a.b",
)
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, "
    + ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
)
SYLLABLES = {
    "ka": "ka ki ku mo no ra shi ta tsu wa yo ze".split(),
    "or": "bel dor ern gard heim lund orn skar thor ulf vin öst".split(),
    "ру": "ва го да жи за ка ли мо ну пре сто ше".split(),
}


def document(
    doc_id: int | None, text: str | None, lang: str | None = None, source=None
) -> tuple:
    return doc_id, text, lang, source, *CONFLICTING_COLUMNS


def generate_text(n_words: int, seed: int, lang: str = "ka") -> str:
    """Generate deterministic text in one of the synthetic languages."""
    rng = random.Random(f"{lang}{seed}")
    words = (rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)) for _ in range(n_words))
    return " ".join(map("".join, words))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new tokens."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


# Exceeds the batch size used to pass text to Python workers.
VERY_LONG_TEXT = " ".join(generate_text(70_000, seed) for seed in range(10))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "12 34 !!",
    "x",
    "\0  🙂 İß",
    "y" * 100_000,
    VERY_LONG_TEXT,
]
