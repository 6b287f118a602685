"""Quality rules that look at lines first, then at the document.

Menus, boilerplate and garbled lines are taken out. A document is rejected if
it loses too much of its text that way.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fxledger.llm.text import SPACES

MOST_LOST = 0.5
"""Share of words that a document may lose with its failing lines."""
SYMBOL_SHARE = 0.2
"""A line with more punctuation than this, by character and beyond its last
mark, is garbled."""
LEAST_SEPARATORS = 3
"""A line with so many menu separators, one for every four words at least, is navigation."""

WORDS_PER_PHRASE = 25
"""Most words of a line for each boilerplate phrase in it. A longer line is text
that mentions the phrase."""

BOILERPLATE = [
    "all rights reserved", "licen[sc]ed under", "released under the", "terms of (use|service)", "privacy policy",
    "cookie (policy|settings)", "use cookies", "enable javascript", "lorem ipsum", "click here to", "sign up for our newsletter",
    "alle rechte vorbehalten", "datenschutzerklärung", "nutzungsbedingungen", "verwendet cookies", "newsletter abonnieren",
    "tous droits réservés", "politique de confidentialité", "conditions d['’]utilisation", "utilise des cookies",
    "todos los derechos reservados", "política de privacidad", "(términos|condiciones) de uso", "utiliza cookies",
]
"""Patterns in lower case."""
_PHRASE = re.compile("|".join(BOILERPLATE))
_PLAIN_PARTS = [max(re.split(r"\(.*?\)|\[.*?\]", phrase), key=len) for phrase in BOILERPLATE]
"""The longest part of each phrase that is plain text."""
_SEPARATOR = re.compile(r"[|»›•]")
_OTHER = re.compile(r"[^\w\s]")
_ENDS = re.compile(r"[.!?…。！？।॥؟۔:;\"'”’)\]]$")
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")
"""Letters of scripts that put no spaces between words: Thai, Lao, Burmese,
Khmer, Japanese and Chinese."""
LEAST_UNSPACED = 12
"""So many of these letters make a line more than a fragment."""

_SPACES = SPACES.encode()
_SYMBOLS = b"#*$%&|<>"
STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_words_kept"]


def _punctuation(line: str) -> int:
    """Punctuation marks, symbols and control characters. Vowel signs, accents and
    joiners that are characters of their own belong to their letters."""
    return sum(unicodedata.category(c) not in ("Mn", "Mc", "Me", "Cf") for c in _OTHER.findall(line))


def _phrases(line: str) -> int:
    """Boilerplate phrases in a line, in any case. Most lines hold none, which a
    search for plain text tells much faster than the patterns do."""
    lower = line.replace("İ", "i").replace("ı", "i").replace("ſ", "s").lower()
    return sum(1 for _ in _PHRASE.finditer(lower)) if any(part in lower for part in _PLAIN_PARTS) else 0


def line_fails(line: str, words: int) -> bool:
    """Whether a line of so many words is navigation, boilerplate or garbled,
    or a fragment: under five words without closing punctuation. Boilerplate
    has a phrase for every ``WORDS_PER_PHRASE`` words at least."""
    separators = len(_SEPARATOR.findall(line))
    if separators >= LEAST_SEPARATORS and 4 * separators >= words:
        return True
    if _punctuation(line) > 1 + SYMBOL_SHARE * len(line):
        return True
    if words < 5 and not _ENDS.search(line) and len(_UNSPACED.findall(line)) < LEAST_UNSPACED:
        return True
    phrases = _phrases(line)
    return phrases > 0 and words <= WORDS_PER_PHRASE * phrases


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    counts = Counter(zip(words, words[1:], words[2:]))
    if len(counts) == max(0, len(words) - 2):
        return 0
    covered = upto = 0
    for start, window in enumerate(zip(words, words[1:], words[2:])):
        if counts[window] > 1:
            covered += start + 3 - max(start, upto)
            upto = start + 3
    return covered


def judge_text(text: bytes) -> tuple[list[int], str]:
    """The numbers named in ``STATS`` and the text of the lines that pass."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    kept, n_kept = [], 0
    for line in lines:
        n, shown = len(line.split()), line.decode("utf-8", "replace").strip()
        if not line_fails(shown, n):
            kept.append(shown)
            n_kept += n
    letters = len(text.translate(None, _SPACES).decode("utf-8", "replace"))
    symbols = len(text) - len(text.translate(None, _SYMBOLS))
    return [len(words), letters, symbols, len(lines) - len(set(lines)), repeated_words(words), n_kept], "\n".join(kept)


def judge(text: Column, with_text: bool = False) -> Column:
    """A struct of the numbers in ``STATS``, as longs, and ``cleaned``.

    Words are separated by ASCII white space. ``n_dup_lines`` counts lines
    equal to an earlier one, ``n_repeat_words`` words in three-word windows
    that occur twice, ``n_words_kept`` words in lines that pass. ``cleaned``,
    the passing lines, is null unless ``with_text``. A null text counts as empty.
    """

    @F.arrow_udf("struct<" + ", ".join(f"{s}: long" for s in STATS) + ", cleaned: string>")
    def run(texts: pa.Array) -> pa.Array:
        numbers, cleaned = [], []
        for value in texts:
            stats, left = judge_text(value.as_py() or b"")
            numbers.append(stats)
            cleaned.append(left if with_text else None)
        columns = [pa.array((n[i] for n in numbers), pa.int64()) for i in range(len(STATS))]
        return pa.StructArray.from_arrays([*columns, pa.array(cleaned, pa.string())], [*STATS, "cleaned"])

    return run(text.cast("binary"))


def loses_too_much(judged: Column, most_lost: float = MOST_LOST) -> Column:
    """Whether failing lines hold more than ``most_lost`` of the words."""
    return judged["n_words_kept"] < (1 - most_lost) * judged["n_words"]
