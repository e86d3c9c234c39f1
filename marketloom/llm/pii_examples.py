"""Synthetic training examples for the PII model, for corpora that have no annotated spans.

Synthetic PII values and hard negatives are inserted between words sampled from the documents, so the model learns
their formats and cues in the context of the corpus. All values are randomly generated, not real personal data.
"""

import random
import re
import string
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract

from marketloom.llm import corpus
from marketloom.llm.pii_spans import (
    CARD,
    CUES,
    EMAIL,
    IP,
    KINDS,
    OTHER_NUMBER_CUES,
    PHONE,
    SECRET,
    passes_luhn,
)

N_EXAMPLES = 9000
N_CONTEXT_PASSAGES = 500

# Placeholders: # is a digit, N a digit from 2 to 9, H a hexadecimal digit, O an octet, W a word, T a top-level domain,
# X a letter or digit, and U an uppercase letter or digit. Templates under None are hard negatives.
TEMPLATES = {
    EMAIL: [
        "W@W.T",
        "W.W##@W#.W.T",
        "W.##@W.W.T",
        "W [at] W [dot] T",
        "W(at)W(dot)T",
        "W at W dot T",
        "W @ W . T",
        "W.W{at}W.T",
        "W##[at]W[.]T",
        "W (at) W.W.T",
    ],
    IP: [
        "O.O.O.O",
        "O.O.O.O",
        "2HHH:HHH:HHHH:HH:HHHH:HHHH:HHH:HHHH",
        "2HHH:HHHH::HHHH:HHH",
        "fe80::HHHH:HHHH:HHHH:HHHH",
    ],
    CARD: [
        "################",
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "4###.####.####.####",
        "37## ###### #####",
        "5### - #### - #### - ####",
    ],
    PHONE: [
        "+1 (###) N##-####",
        "+## ## #### ####",
        "+## ##########",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "0N## ### ####",
        "0N ## ## ## ##",
        "0N##/#######",
        "1-800-N##-####",
    ],
    SECRET: [
        "sk-" + "X" * 32,
        "W_" + "X" * 36,
        "AKIA" + "U" * 16,
        "X" * 24,
        "X" * 20 + "/" + "X" * 18 + "=",
    ],
    None: [
        "20##-0#-1#",
        "1#/0#/20##",
        "1#.0#.20## 1#:##",
        "1#:##:##",
        "19##-20##",
        "N ### ### ###",
        "N##.###.###",
        "#.########",
        "## ## ## ## ## ##",
        "###.## ###.## ###.##",
        "#.##.#.####",
        "#.#.#.#.#.#",
        "9##.O.O.7##",
        "978-#-###-#####-#",
        "N##-#######-#######",
        "#######",
        "N#########",
        "############",
        "#############",
        "################",
        "################",
        "#### #### #### ####",
        "HH:HH:HH:HH:HH:HH",
        "a#########bHHHH",
        "HHHHc##############dHH",
        "H" * 40,
        "H" * 32,
        "HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH",
        "W at W.T",
        "W at W.W",
        "W@#.#.##",
        "W @ ##.##",
        "https://W.T/W/W-W-####",
        "/W/W/W##/W",
        "W_W_W#",
        "W-W-W-20##",
        "WBWCWDW",
    ],
}
CUE_REQUIRED_TEMPLATES = {
    PHONE: ["N#########", "N##-####", "N## N## ####"],
    SECRET: ["H" * 20, "H" * 32, "H" * 40, "H" * 64, "W##!UW#", "X" * 12],
}

Templates = Mapping[str | None, Sequence[str]]


def generate_synthetic_examples(
    docs: DataFrame,
    count: int = N_EXAMPLES,
    seed: int = 7,
    templates: Templates = TEMPLATES,
) -> DataFrame:
    """Generate ``count`` rows (text, spans), sampling context words from ``N_CONTEXT_PASSAGES`` short passages."""
    passage = regexp_extract(corpus.text_or_empty(), r"[^0-9@]{200}", 0).alias(
        "passage"
    )
    context_rows = corpus.draw(
        docs.select("doc_id", passage), N_CONTEXT_PASSAGES, "doc_id"
    ).collect()
    words = sorted(word for row in context_rows for word in row.passage.split()) or [
        "and"
    ]
    rng = random.Random(seed)
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    schema = pa.schema({"text": pa.string(), "spans": pa.list_(span_type)})
    examples = [_generate_example(words, templates, rng) for _ in range(count)]
    return docs.sparkSession.createDataFrame(pa.Table.from_pylist(examples, schema))


def _generate_example(
    words: list[str], templates: Templates, rng: random.Random
) -> dict:
    text, spans = "", []
    for kind, fragment in _pieces(words, templates, rng):
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(fragment)}
            )
        text += fragment
    return {"text": text.rstrip(), "spans": spans}


def _pieces(
    words: list[str], templates: Templates, rng: random.Random
) -> Iterator[tuple[str | None, str]]:
    """Yield (kind, text) fragments: one or two values with optional cues, surrounded by context words."""
    yield None, "".join(f"{word} " for word in rng.choices(words, k=rng.randrange(7)))
    for _ in range(rng.choice((1, 1, 1, 2))):
        kind = rng.choice([*KINDS, None, None, None])
        has_cue = rng.random() < (0.7 if kind == SECRET else 0.4)
        quote = rng.choice(("", "", "", '"'))
        if has_cue:
            yield None, rng.choice(
                sorted(CUES.get(kind, OTHER_NUMBER_CUES))
            ) + rng.choice((" ", ": ", " is ", " = "))
        template = rng.choice(
            [*templates[kind], *has_cue * CUE_REQUIRED_TEMPLATES.get(kind, [])]
        )
        yield from (
            (None, quote),
            (kind, _fill_template(template, kind, rng)),
            (None, quote),
        )
        yield None, rng.choice((" ", " ", " ", " ", ", ", ". ", "\n", "; ", "! "))
    yield None, " ".join(rng.choices(words, k=rng.randrange(7)))


def _fill_template(template: str, kind: str | None, rng: random.Random) -> str:
    """Fill a template with random values. Cards pass the Luhn check; other values with 13 to 19 digits fail it."""
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: rng.choice(string.digits[2:]),
        "H": lambda: rng.choice(string.hexdigits[:16]),
        "O": lambda: str(rng.randrange(256)),
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))),
        "X": lambda: rng.choice(string.ascii_letters + string.digits),
        "U": lambda: rng.choice(string.ascii_uppercase + string.digits),
        "T": lambda: rng.choice(("com", "org", "net", "de", "fr", "info")),
    }
    while True:
        value = re.sub("[#NHOWTXU]", lambda match: generators[match[0]](), template)
        digits = re.sub("[^0-9]", "", value)
        if not 13 <= len(digits) <= 19 or passes_luhn(digits) == (kind == CARD):
            return value
