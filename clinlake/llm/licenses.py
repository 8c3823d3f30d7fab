"""License texts and notices in documents, found by conditional compression.

A text that repeats a license's wording hardly needs space once the compressor
knows that wording. Each candidate block is compressed alone and with every
template whose words it has as a raw dictionary. The templates are ranked by
what they save; in this order their exact differences in wording confirm or
refuse them, and what one has explained is closed to those that follow.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache, partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.license_texts import LICENSES
from clinlake.llm.tables import read_table

#: A line with one of these may belong to a license.
HINT = r"(?i)licen[sc]e|copyright|warrant|permission|redistribut|public domain|CC BY|CC0"
#: Wording that may differ, as a share of the template's words.
DIFFERENT = 0.1
#: Words that tell a license from another one with nearly the same wording.
TELLING = re.compile(r"\b(?:(?:lesser|library|affero) general|sharealike|noncommercial|noderivatives|noderivs)\b")
#: Blocks are searched in windows of this many times the words of the longest template.
WINDOW = 4
#: Longer windows are not remembered.
REMEMBERED_CHARS = 10_000
_NUMBER, _VERSION = re.compile(r"\d"), re.compile(r"v?\d+\.\d+")
#: What an identifier or a project file states, and what joins several licenses there.
_EXPRESSION = re.compile(r"(?i)licen[sc]e(?:-identifier)?[\"']?\s*[:=][^\n]*")
_JOINED = re.compile(r"(?i)\s(?:or|and)\s")
_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")

Templates = tuple[tuple[str, str], ...]


def templates(licenses: dict[str, list[str]] = LICENSES) -> Templates:
    """(name, wording) of every wording."""
    return tuple((name, text) for name, texts in licenses.items() for text in texts)


@lru_cache(maxsize=None)
def _vocabulary(known: Templates) -> frozenset[str]:
    return frozenset(w for _, text in known for w in _WORD.findall(text.lower()))


@lru_cache(maxsize=None)
def _wordings(known: Templates) -> list[tuple[list[str], Counter[str]]]:
    """The words of each template, in order and counted."""
    return [(words := _WORD.findall(text.lower()), Counter(words)) for _, text in known]


@lru_cache(maxsize=None)
def _compressors(known: Templates) -> list[zstandard.ZstdCompressor]:
    """One without and, in the order of the templates, one with the words of each as its dictionary."""
    options = zstandard.ZstdCompressionParameters.from_level(19, write_content_size=False, write_checksum=False, write_dict_id=False)
    raw = [zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT) for words, _ in _wordings(known)]
    return [zstandard.ZstdCompressor(compression_params=options), *(zstandard.ZstdCompressor(compression_params=options, dict_data=d) for d in raw)]


def blocks(text: str, known: Templates) -> Iterator[tuple[int, str]]:
    """(first line, block) of runs of lines that speak mostly in the templates' words and hold a hint.

    A run goes on over lines without words, such as blank ones and bare comment marks.
    """
    words, lines, run, hinted = _vocabulary(known), text.split("\n"), [], False
    for n, line in enumerate([*lines, None]):
        own = _WORD.findall(line.lower()) if line is not None else []
        if line is not None and not own:
            continue
        hint = line is not None and re.search(HINT, line) is not None
        if hint or len(own) > 3 * (not run) and sum(w in words for w in own) >= 0.8 * len(own) > 0:
            run.append(n)
            hinted |= hint
            continue
        if hinted:
            yield run[0], "\n".join(lines[run[0] : run[-1] + 1])
        run, hinted = [], False


def _places(wording: list[str], words: list[str], parts: list[tuple[int, int]]) -> Iterator[tuple[int, int, tuple[str, ...], tuple[str, ...]]]:
    """Where ``parts`` of ``words`` repeat a wording: (first word, end, missing words, added words).

    The longest common run of words anchors a comparison with the words around
    it; the search then goes on before and after.
    """
    spare = int(DIFFERENT * len(wording))
    needed, matcher, parts = Counter(wording), SequenceMatcher(None, wording, words, autojunk=False), list(parts)
    while parts:
        low, high = parts.pop()
        if high - low < len(wording) - spare or (needed & Counter(words[low:high])).total() < len(wording) - spare:
            continue
        anchor = matcher.find_longest_match(0, len(wording), low, high)
        begin = max(low, anchor.b - anchor.a - spare)
        near = words[begin : min(high, anchor.b - anchor.a + len(wording) + spare)]
        steps = SequenceMatcher(None, wording, near, autojunk=False).get_opcodes()
        same = [(i, j, k, m) for step, i, j, k, m in steps if step == "equal"]
        first, end = same[0][2], same[-1][3]
        inside = [(i, j, max(k, first), min(m, end)) for step, i, j, k, m in steps if step != "equal"]
        missing = tuple(w for i, j, _, _ in inside for w in wording[i:j])
        added = tuple(w for _, _, k, m in inside for w in near[k:m])
        if len(missing) + len(added) <= spare and not any(_other_license(wording, near, *x) for x in inside):
            yield begin + first, begin + end, missing, added
            parts += [(low, begin + first), (begin + end, high)]
        else:
            parts += [(low, anchor.b), (anchor.b + anchor.size, high)]


def _other_license(wording: list[str], near: list[str], i: int, j: int, k: int, m: int) -> bool:
    """Whether a difference names another license or version: by a word, a number in place of another, or a lacking version."""
    sides = (wording, i, j), (near, k, m)
    renumbered = all(any(map(_NUMBER.search, words[a:b])) for words, a, b in sides)
    unversioned = any(_VERSION.fullmatch(w) or before == "version" and w.isdigit() for before, w in zip(["", *wording][i:j], wording[i:j]))
    return renumbered or unversioned or any(a < b and TELLING.search(" ".join(words[a : b + 1])) for words, a, b in sides)


def _ranked(words: list[str], known: Templates) -> list[tuple[float, int]]:
    """(share of the compressed size saved, template) of all templates that save space and may be confirmed, the best first."""
    counted, (plain, *primed) = Counter(words), _compressors(known)
    possible = [k for k, (w, n) in enumerate(_wordings(known)) if (n & counted).total() >= len(w) - int(DIFFERENT * len(w))]
    if not possible:
        return []
    data = " ".join(words).encode()
    alone = len(plain.compress(data))
    saved = [(1 - len(primed[k].compress(data)) / alone, k) for k in possible]
    return sorted((x for x in saved if x[0] > 0), key=lambda x: (-x[0], -len(_wordings(known)[x[1]][0]), x[1]))


Found = tuple[int, int, str, float, float, tuple[str, ...], tuple[str, ...]]


def _explained(text: str, known: Templates) -> tuple[Found, ...]:
    """(first word, end, name, size saved, share of wording, missing words, added words) in words divided by blanks."""
    words, found = text.split(" "), []
    free = [(0, len(words))]
    for share, k in _ranked(words, known):
        wording = _wordings(known)[k][0]
        for low, high, missing, added in _places(wording, words, free):
            found.append((low, high, known[k][0], share, 1 - len(missing) / len(wording), missing, added))
            free = [part for a, b in free for part in ([(a, low), (high, b)] if a <= low < b else [(a, b)])]
    return tuple(sorted(found))


_remembered = lru_cache(maxsize=20_000)(_explained)


def identify(block: str, known: Templates) -> Iterator[tuple[str, int, int, float, float, tuple[str, ...], tuple[str, ...]]]:
    """The licenses in a block: (name, first line, last line, size saved, share of wording, missing words, added words).

    The block may hold more than a template; words added within the template's
    wording count as differences, those around it do not. It is searched in
    overlapping windows, so a long block takes time in proportion to its length.
    """
    block = _EXPRESSION.sub(lambda x: _JOINED.sub(" license: ", x[0]), block)
    lined = [(n, w) for n, line in enumerate(block.lower().split("\n")) for w in _WORD.findall(line)]
    size, start = WINDOW * max((len(w) for w, _ in _wordings(known)), default=1), 0
    while start < len(lined):
        text = " ".join(w for _, w in lined[start : start + size])
        last = start + size >= len(lined)
        following = start + size // 2
        for low, high, name, *rest in (_remembered if len(text) <= REMEMBERED_CHARS else _explained)(text, known):
            if last or low < size // 2:  # a later one is whole in the next window
                yield name, lined[start + low][0], lined[start + high - 1][0], *rest
                following = max(following, start + high)
        start = len(lined) if last else following


def _scan(batches: Iterator[pa.RecordBatch], known: Templates) -> Iterator[pa.RecordBatch]:
    wordlist = pa.list_(pa.string())
    types = [pa.string(), pa.int32(), pa.int32(), pa.float64(), pa.float64(), wordlist, wordlist]
    names = ["license", "first_line", "last_line", "size_saved", "same_wording", "missing", "added"]
    for batch in batches:
        found = []
        for k, text in enumerate(batch.column(1).to_pylist()):
            for start, block in blocks(text, known):
                found += [(k, name, start + first, start + last, *rest) for name, first, last, *rest in identify(block, known)]
        docs, *columns = zip(*found) if found else [()] * 8
        columns = [pa.array(map(list, c) if t == wordlist else c, t) for c, t in zip(columns, types)]
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(docs, pa.int64())), *columns], ["doc_id", *names])


def find_licenses(docs: DataFrame, licenses: dict[str, list[str]] = LICENSES) -> DataFrame:
    """A row for every license found in ``docs`` (doc_id, text).

    Gives the lines (from 0) of the wording, the share of the compressed size of the text
    around it that the license's wording saves, the share of that wording it repeats, and
    the words that are missing from it or added to it. Null, empty and other texts
    without a license give no row; repeated rows give repeated results.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, license string, first_line int, last_line int, size_saved double, same_wording double, missing array<string>, added array<string>"
    hinted = docs.select("doc_id", "text").where(F.col("text").rlike(HINT))
    return hinted.mapInArrow(partial(_scan, known=templates(licenses)), schema)


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licenses in the documents table."""
    return find_licenses(read_table(spark, source_dir, "documents"))
