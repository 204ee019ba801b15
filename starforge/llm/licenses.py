"""Licences named or quoted in documents, by rules over known sentences.

Sentences are normalised and looked up among known licence sentences. A licence is recognised where
the identifiers of neighbouring known sentences follow one of its rules. Sentences that grant a licence by
name are known in any wording: with words around them, and with names and versions spelt as people do.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.license_rules import COMMONS_VERSIONS, CREATIVE_COMMONS, FAMILIES, REMARKS, RULES, SENTENCES, WORKS
from starforge.session import table_path

#: What a sentence's words may stand in for: who grants the licence, and how it is put.
SUBJECT = re.compile(r"^(?:(?:this|the) (?:\w+ ){1,3}(?:is|are) )?(?:released|distributed|made available|provided|published|licensed)(?: to you)? under ")
#: A line's end, or a mark that ends a sentence and white space after it.
END = re.compile(r"\n+|(?<=[.;:!?])\s+")
#: Words that the open parts of a sentence and its subject may take, however its lines are wrapped.
OPEN_WORDS = 40
#: Words that may stand between two sentences of one rule, such as copyright lines.
APART = 100

#: Where a text may cite a licence. Only sentences around such places are read for names.
HINT = re.compile(
    r"\b(?:(?:un)?licen[sc]|[al]?gpl|gnu\b|cc[ -]?(?:by|0)|creative\s+commons|apache\b|mozilla\b|"
    r"under\s+(?:the\s+)?(?:terms\s+of\s+)?(?:the\s+)?(?:mit|bsd|isc|expat)\b)", re.IGNORECASE,
)
VERSION = r"(?: (?P<v{0}>\d(?: \d)?)(?! ?\d))?"
NAME = "(?:(?:the|a|an) )?(?:" + "|".join(
    [rf"(?P<cc>{CREATIVE_COMMONS}){VERSION.format('cc')}"]
    + [rf"(?P<f{i}>{pattern})\b(?: license)?" + (VERSION.format(i) if versions else "") for i, (_, pattern, versions) in enumerate(FAMILIES)]
) + r")\b(?: (?:international|unported|generic|only))?(?P<called> (?:public )?license)?(?P<later>(?: of the license)? or (?:at your option )?(?:any )?(?:later|newer))?"
GRANT = re.compile(r"(?P<before>.*?)\b(?:licensed|released|distributed|made available|available|provided|published)(?: to you)? under (?:the )?(?:(?:terms|conditions)(?: and conditions)? of )?" + NAME + r"\b")
#: A name that stands for a notice by itself: a heading, a tag, or a short form.
LABEL = re.compile(r"(?P<tag>spdx license identifier |licensed? )?" + NAME + r"(?P<licensed> licensed)?\Z")
OF_WORK = re.compile(rf"\b(?:this|these|our|{WORKS.replace(' ', '|')})\b")
REMARK = re.compile(rf"\b(?:{REMARKS.replace(' ', '|')})\b")


class Found(NamedTuple):
    """A licence in a text: its name, where it begins and ends, and the sentences that show it."""

    license: str
    start: int
    end: int
    sentences: list[str]


def normalise(sentence: str) -> str:
    """Lower-case words without punctuation, with the usual ways to grant a licence put alike."""
    words = " ".join(re.findall(r"[a-z0-9]+", sentence.lower()))
    return SUBJECT.sub("licensed under ", words)


def cited(sentence: str) -> str | None:
    """The licence that a sentence grants by name, such as ``GPL-3.0-or-later``; None if it only speaks of one."""
    words = re.sub(r"(?<=\d)\+", " or later ", sentence.lower()).replace("licence", "license")
    words = re.sub(r"(?<=gpl|mpl|epl)(?=v?\d)", " ", " ".join(re.findall(r"[a-z0-9]+", words)))
    words = re.sub(r"\b(?:version |ver |v ?)(?=\d)", "", words)
    found = GRANT.match(words)
    if found:
        before = found["before"]
        if REMARK.search(before) or (before.strip() and not OF_WORK.search(before)):
            return None
    else:
        found = LABEL.match(words)
        if not found:
            return None
        parts = found.groupdict()
        names = any(parts[key] for key in ("tag", "called", "licensed")) or "license" in words.split() or any(value for key, value in parts.items() if re.fullmatch(r"v(?:cc|\d+)", key))
        if not names:
            return None
    if found["cc"]:
        name, place, versions = "CC-BY" + "".join(f"-{part.upper()}" for part in ("nc", "sa", "nd") if found[part]), "vcc", COMMONS_VERSIONS
    else:
        place, (name, _, versions) = next((f"v{i}", family) for i, family in enumerate(FAMILIES) if found[f"f{i}"])
    number = found.groupdict().get(place)
    number = number and (number.replace(" ", ".") if " " in number else f"{number}.0")
    return name if number not in versions else f"{name}-{number}{'-or-later' if found['later'] else ''}"


def citations(text: str, parts: list[tuple[int, int]]) -> dict[int, tuple[str, int]]:
    """For each line that begins a sentence which grants a licence by name: the licence, and the lines up to its name's end."""
    begins = [a for a, _ in parts]
    found: dict[int, tuple[str, int]] = {}
    done = 0
    for hint in HINT.finditer(text):
        first = last = bisect_right(begins, hint.start()) - 1
        if first < done:
            continue
        words = 0
        while first > done and not ends_sentence(text, parts[first - 1][1]) and words < OPEN_WORDS:
            first -= 1
            words += len(text[slice(*parts[first])].split())
        words = 0
        while last + 1 < len(parts) and not ends_sentence(text, parts[last][1]) and words < OPEN_WORDS:
            last += 1
            words += len(text[slice(*parts[last])].split())
        done = last + 1
        # A line may hold a whole notice without a full stop, so sentences within lines count too.
        for at in range(first, last + 1):
            if name := cited(text[parts[at][0] : parts[last][1]]) or cited(text[slice(*parts[at])]):
                lines = next((n for n in range(1, last - at + 1) if cited(text[parts[at][0] : parts[at + n - 1][1]]) == name), last - at + 1)
                found[at] = name, lines
                break
    return found


def ends_sentence(text: str, end: int) -> bool:
    """Whether a line that ends there ends a sentence or paragraph; a colon leads on."""
    return text[end - 1] in ".;!?" or text[end : end + 2] in ("\n\n", "")


PLAIN = {text: name for name, texts in SENTENCES.items() for text in texts if "*" not in text}
OPEN = [
    (re.compile(re.escape(text).replace(r"\ \*", r"(?: .*)?").replace(r"\*", ".*") + r"\Z"), name)
    for name, texts in SENTENCES.items() for text in texts if "*" in text
]
#: The sentence that stands for each licence cited by name, where rules ask for it.
CITED = {name: rule[0] for name, rule in reversed(RULES) if len(rule) == 1}
MOST_WORDS = OPEN_WORDS + max(len(text.split()) for texts in SENTENCES.values() for text in texts)
#: First words of all known sentences, as they stand before subjects are put alike too.
FIRST = {text.split()[0] for texts in SENTENCES.values() for text in texts} | {"this", "the", "released", "distributed", "made", "provided", "published"}


def known_sentence(text: str, parts: list[tuple[int, int]]) -> tuple[str, int] | None:
    """The known sentence that the first of these lines begins, and how many lines it takes.

    The longest fixed sentence comes first. One with open words ends where the first full sentence or paragraph that fits does.
    """
    wordings = [normalise(text[parts[0][0] : end]) for _, end in parts]
    for lines in range(len(parts), 0, -1):
        if name := PLAIN.get(wordings[lines - 1]):
            return name, lines
    for lines, (_, end) in enumerate(parts, 1):
        if text[end - 1] in ".;:!?" or text[end : end + 2] in ("\n\n", "") or lines == len(parts):
            for pattern, name in OPEN:
                if pattern.match(wordings[lines - 1]):
                    return name, lines
    return None


def lines_of_sentence(words: list[int], at: int) -> int:
    """How many lines from ``at`` on a known sentence can take, by the words of each."""
    total, end = 0, at
    while end < len(words) and (total == 0 or total + words[end] <= MOST_WORDS):
        total += words[end]
        end += 1
    return end - at


def find_licenses(text: str | None) -> list[Found]:
    """All licences in a whole text, in order. Each known sentence counts for one at most."""
    if not text:
        return []
    ends = [(at.start(), at.end()) for at in END.finditer(text)]
    parts = [(a, b) for a, b in zip([0, *[e for _, e in ends]], [*[s for s, _ in ends], len(text)], strict=True) if b > a]
    words = [len(text[a:b].split()) for a, b in parts]
    known: list[tuple[str, int, int]] = []
    names, at = citations(text, parts), 0
    while at < len(parts):
        first = re.search(r"[a-z0-9]+", text[parts[at][0] : parts[at][1]].lower())
        one = known_sentence(text, parts[at : at + lines_of_sentence(words, at)]) if first and first[0] in FIRST else None
        if at in names and (one is None or one[0] in CITED.values()):
            name, lines = names[at]
            one = CITED.get(name, name), lines
        if one:
            known.append((one[0], parts[at][0], parts[at + one[1] - 1][1]))
            at += one[1] - 1
        at += 1
    near = [len(text[a[2] : b[1]].split()) <= APART for a, b in zip(known, known[1:])]
    found, at = [], 0
    while at < len(known):
        name, rule = next(
            ((name, rule) for name, rule in RULES if [one[0] for one in known[at : at + len(rule)]] == rule and all(near[at : at + len(rule) - 1])),
            (known[at][0], [known[at][0]]),
        )
        if len(rule) > 1 or name not in SENTENCES:
            found.append(Found(name, known[at][1], known[at + len(rule) - 1][2], rule))
        at += len(rule)
    return found


def licenses_of(text: Column) -> Column:
    """An array of :class:`Found` for each text; empty for one that is NULL or names no licence."""
    kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("sentences", pa.list_(pa.string()))]))

    @F.arrow_udf("array<struct<license string, start int, end int, sentences array<string>>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[one._asdict() for one in find_licenses(text.as_py())] for text in texts], kind)

    return scan(text)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row for each licence found in each row of ``docs``.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``license``, ``start`` and
    ``end`` (code points, the end not included) and ``sentences``.
    """
    return docs.select("doc_id", F.explode(licenses_of(F.col("text"))).alias("found")).select("doc_id", "found.*")


def run_scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences found in the documents table."""
    return scan_licenses(spark.read.parquet(table_path(folder, "documents")))
