"""Synthetic training data for bootstrapping a PII tagger when no labelled data is available.

All names, numbers and credentials are fake, generated at random from the templates below.
"""

import random
import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from tallymart.llm.word_shapes import CUES
from tallymart.sources.tables import create_local_df

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"

# In a template, <d4> expands to four random digits and <d1-3> to between one and three; the other
# alphabets work the same way. <title> expands to a cue word, and <Title> to a capitalized one.
ALPHABETS = {
    "d": digits,
    "a": ascii_lowercase,
    "A": ascii_uppercase,
    "h": digits + "abcdef",
    "X": digits + ascii_uppercase,
    "x": digits + ascii_letters,
}

# Maps each PII kind to (prefix templates, value templates).
PII_TEMPLATES = {
    "email": (
        ("", "", "mail: "),
        (
            "<a3-9>@<a4-8>.<a2-3>",
            "<a2-9>.<a3-9>@<a4-8>.<a2>.<a2>",
            "<a2-9>.<d1-4>@<a4><d1>.<a7>.<a3>",
            "<A1><a3-7>_<x3-6>@<a3-6>-<a3-6>.<a3>",
        ),
    ),
    "ip": (
        ("", "", "from "),
        (
            "1<d1-2>.<d1-2>.<d1-2>.<d1-2>",
            "1<d2>.1<d1-2>.1<d1-2>.1<d1-2>",
            "<h4>:<h4>::<h4>:<h4>",
            "<h4>:<h4>:<h4>:<h4>:<h4>:<h4>:<h4>:<h4>",
        ),
    ),
    "card": (
        ("", "", "card "),
        ("<d15-16>", "<d4> <d4> <d4> <d4>", "<d4>-<d4>-<d4>-<d4>", "<d4> <d6> <d5>"),
    ),
    "phone": (
        ("", "", "<phone> ", "<Phone>: "),
        (
            "+<d1> (<d3>) <d3>-<d4>",
            "(<d3>) <d3>-<d4>",
            "<d3>-<d3>-<d4>",
            "<d3>.<d3>.<d4>",
            "+<d2> <d2-3> <d3-4> <d4>",
            "+<d10-12>",
        ),
    ),
    "name": (
        ("<Title> ", "<Title>. "),
        (
            "<A1><a3-9>",
            "<A1><a2-7> <A1><a3-9>",
            "<A1><a2-7> <A1><a3-9>",
            "<A1>. <A1><a3-9>",
        ),
    ),
    "address": (
        ("", "at "),
        ("<d1-4> <A1><a3-9> <Street>", "<d1-4> <A1><a3-6> <A1><a3-9> <Street>"),
    ),
    "ssn": (("", "SSN "), ("<d3>-<d2>-<d4>",)),
    "secret": (
        ("<secret> = ", '<secret> = "', "<secret>: ", "<Secret> "),
        ("<h16-64>", "<d1><x15-44>"),
    ),
}

# Credentials that are recognizable without surrounding context.
BARE_SECRET_TEMPLATES = (
    "<secret>=<h12-40>",
    "<secret>=<d1><x9-30>",
    "<A4><X6><d1><X9>",
    "<A8-12><d1-2><A8-10>",
)

# Non-PII text. Common templates are repeated to increase their sampling weight.
PLAIN_TEMPLATES = (
    *["<a1-14>"] * 12,
    *["<A1><a1-10>", "<a2-10>,", "<a2-10>. <A1><a1-10>"] * 3,
    "<A1><a1-10>. <A1><a1-10>",
    "<A1><a2-8> <A1><a2-8> <A1><a2-8>,",
    "<A1-12>",
    "<A1-9> <A1-9> <A1-9>",
    "<a1-3><A1-6> <A1-3><a1-6> <A1-9>",
    "<A1-4><a1-3><A1-4> <a1-3><A1-6>",
    "(<a2-8>)",
    '"<a2-8>"',
    "<a2-6>-<a2-6>",
    "<a2-9>.<a2-4>",
    "<A1><a2-9>.<a2-4>",
    "<a2-9>.<A1><a2-9>",
    "<A1><a2-6>_<a2-6>-<a2-6>",
    "<a1-4>'<a1-6> <a2-6>/<a2-6> <a2-6>:<a2-6>",
    "<a2-8>: <a2-8>",
    "<a2-8> = <a2-8>",
    "| <A1><a2-8> | <a2-8> |",
)

# Hard negatives: non-PII text that resembles PII.
HARD_NEGATIVE_TEMPLATES = (
    "<d1-4>",
    "<d5-10>",
    "<d1>.",
    "<d1-2>.<d1-2>",
    "<A2> <A2>-<A2> <d1>.<d1>.",
    "<Number> <d1>.<d1>.",
    "<number> <d1>.<d1-2>.<d1-2>",
    "<number> <d3-13>",
    "<number> <h7-40>",
    "<d4>-<d2>-<d2>",
    "<d2>.<d2>.<d4>",
    "<d1-2>/<d1-2>/<d4>",
    "<d2>:<d2>:<d2>",
    "<d4>-<d4>",
    "<d4> <d4>",
    "(<d4>)",
    "<d1-4> <A1><a3-9>",
    "$<d1-3>,<d3>.<d2>",
    "+<d1-2>",
    "<d1-2>%",
    "<A1-3><d1-4>",
    "<a3-6>=<d1-3>",
    "@<a4-10>",
    "www.<a4-9>.<a3>",
    "https://<a4-9>.<a3>/<x4-12>?<a2-4>=<d1-4>",
    "<title>. <A1><a2-8>",
    "<street>",
    "<phone>",
    "<secret>",
)


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate ``num_examples`` rows of single-line ``text`` with labelled PII ``spans``."""
    rng = random.Random(seed)
    return create_local_df(
        spark,
        [_generate_example(rng) for _ in range(num_examples)],
        f"text string, spans {SPANS_SCHEMA}",
    )


def _generate_example(rng: random.Random) -> tuple[str, list[dict]]:
    text, spans = "", []
    for segment_type in rng.choices(
        ["plain", "lookalike", "personal"], [5, 1, 1], k=rng.randint(1, 14)
    ):
        if segment_type == "personal":
            kind = rng.choice(list(PII_TEMPLATES))
            prefix, template = map(rng.choice, PII_TEMPLATES[kind])
            if kind == "secret" and rng.random() < 0.4:
                prefix = ""
                template = rng.choice(BARE_SECRET_TEMPLATES)
            text += _fill_template(prefix, rng)
            value = _fill_template(template, rng)
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
            text += (
                value
                + '"' * prefix.endswith('"')
                + rng.choice(["", "", "", "", ",", ".", "!"])
            )
        else:
            text += _fill_template(
                rng.choice(
                    PLAIN_TEMPLATES
                    if segment_type == "plain"
                    else HARD_NEGATIVE_TEMPLATES
                ),
                rng,
            )
        text += " "
    return text, spans


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        name, min_len, max_len = match.groups()
        if min_len is None:
            word = rng.choice(CUES[name.lower()])
            return word.capitalize() if name.istitle() else word
        return "".join(
            rng.choices(
                ALPHABETS[name], k=rng.randint(int(min_len), int(max_len or min_len))
            )
        )

    return re.sub(r"<([A-Za-z]+)([0-9]+)?(?:-([0-9]+))?>", expand_placeholder, template)
