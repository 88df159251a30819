"""Parse a message into the author's own text and the passages quoted with `>` markers."""

import re
import unicodedata
from dataclasses import dataclass
from itertools import groupby

import xxhash

_QUOTE_MARKS = re.compile(r"(?:[ \t]*>)*")
_ATTRIBUTION_SUFFIXES = (
    "wrote:",
    "writes:",
    "schrieb:",
    "écrit :",
    "écrit:",
    "escribió:",
)
_SENTENCE_TERMINATORS = tuple(".!?。！？")

# Both patterns start with a simple character class, which lets the regex engine skip ahead.
_SENTENCE_END = re.compile(r"[.!?。！？](?:(?<![.!?])|\s|$)")
_NON_WORD_CHAR = re.compile(r"\W")


@dataclass(frozen=True)
class Passage:
    """A paragraph's quote level (number of `>` markers), hash, and sentence lengths by hash."""

    level: int
    hash: int
    sentences: dict[int, int]

    @classmethod
    def of(cls, text: str, level: int = 0) -> "Passage":
        """Build a passage from text. Hashes ignore case, punctuation and line wrapping."""
        sentences = _SENTENCE_END.split(unicodedata.normalize("NFKC", text).casefold())
        stripped = list(filter(None, map(_strip_non_word_chars, sentences)))
        return cls(
            level,
            _hash("".join(stripped)),
            {_hash(part): len(part) for part in stripped},
        )


@dataclass(frozen=True)
class ParsedMessage:
    """A message's own text, its passage and sentence hashes, and the passages it quotes."""

    own_text: str
    own_passages: list[int]
    own_sentences: list[int]
    quoted: list[Passage]


def parse_message(text: str) -> ParsedMessage:
    """Split a message by quote level, dropping attributions such as "Ann wrote:" before a quote.

    The author's sentences are extracted from both paragraphs and individual lines, since a reply
    may quote either. Paragraphs with no letters or digits do not count as passages.
    """
    lines = _parse_quote_levels(text)
    own_passages = set()
    own_sentences = set()
    quoted = []
    for (level, is_blank), group in groupby(
        lines, lambda line: (line[0], not line[1].strip())
    ):
        if is_blank:
            continue
        paragraph = [content for _, content in group]
        passage = Passage.of(" ".join(paragraph), level)
        if passage.sentences and level:
            quoted.append(passage)
        elif passage.sentences:
            own_passages.add(passage.hash)
            own_sentences.update(passage.sentences)
            if not all(
                line.rstrip().endswith(_SENTENCE_TERMINATORS) for line in paragraph[:-1]
            ):
                own_sentences.update(
                    *(Passage.of(line).sentences for line in paragraph)
                )
    if any(level for level, _ in lines):
        own_groups = (
            group for level, group in groupby(lines, lambda line: line[0]) if not level
        )
        parts = (
            "\n".join(content for _, content in group).strip("\r\n")
            for group in own_groups
        )
        text = "\n\n".join(part for part in parts if part.strip())
    return ParsedMessage(text, sorted(own_passages), sorted(own_sentences), quoted)


def _strip_non_word_chars(sentence: str) -> str:
    """Remove non-word characters, skipping the regex in the common case of spaces and commas."""
    stripped = sentence.encode().translate(None, b" ,").decode()
    return stripped if stripped.isalpha() else _NON_WORD_CHAR.sub("", stripped)


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return each line's quote level and content, omitting attributions before a deeper quote."""
    lines, next_level = [], 0
    for line in reversed(text.split("\n")):
        prefix = _QUOTE_MARKS.match(line)[0]
        level = prefix.count(">")
        content = line[len(prefix) :]
        if level >= next_level or not content.rstrip().endswith(_ATTRIBUTION_SUFFIXES):
            lines.append((level, content))
        if content.strip():
            next_level = level
    return lines[::-1]
