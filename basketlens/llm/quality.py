"""Line-first cleaning: judge every line, drop the bad ones, then judge what is left of the document.

A line goes when one of these rules fails:

* punctuation: it has ``SHORT_LINE`` words or more and its paragraph, the neighbouring lines up to an empty one,
  has no sentence mark of any script; or symbols and exclamation marks make up more than a tenth of its characters;
* navigation: it is a list of links or menu entries, cut up by bars, bullets or arrows;
* boilerplate: it repeats an earlier line of the document, or one word sequence fills most of it.

A document is kept when its first checks pass (``min_words`` words; at most half of the words inside
repeated three-word windows) and cleaning left it at least ``1 - max_lost`` of its words.

A null or empty text has no words and isn't kept. Rows are judged one by one: repeated rows get equal
verdicts, other columns are carried along.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.words import mix, rows_of, shingles, whole_runs, word_hashes
from basketlens.session import ship_package

SYMBOLS = "#*$%&|<>"
SHORT_LINE = 12
FIGURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "n_words_kept long, clean_text string")
NOISE = "#*$%&<>!^~{}=\\"
MENU = ("|", "•", "·", "»", "›", ">", "→", "/")
_MARKS = re.compile(f"[{re.escape(NOISE + ''.join(MENU))}]")
# Unicode's sentence terminals, colons, semicolons and ellipses; Thai and Lao end sentences with a space.
_SENTENCE = re.compile(
    r"[.!?:;…：；\u037e\u0589\u061b\u061d-\u061f\u06d4\u0700-\u0702\u07f9\u0837\u0839\u083d\u083e\u0964\u0965\u0f0d-\u0f12\u104a\u104b"
    r"\u1362\u1367\u1368\u166e\u1735\u1736\u17d4\u17d5\u1803\u1809\u1944\u1945\u1aa8-\u1aab\u1b4e\u1b4f\u1b5a\u1b5b\u1b5e\u1b5f\u1b7d-\u1b7f"
    r"\u1c3b\u1c3c\u1c7e\u1c7f\u2024\u203c\u203d\u2047-\u2049\u2cf9-\u2cfb\u2e2e\u2e3c\u2e53\u2e54\u3002\ua4ff\ua60e\ua60f\ua6f3\ua6f7"
    r"\ua876\ua877\ua8ce\ua8cf\ua92f\ua9c8\ua9c9\uaa5d-\uaa5f\uaaf0\uaaf1\uabeb\ufe52\ufe56\ufe57\uff01\uff0e\uff1f\uff61"
    r"\U00010a56\U00010a57\U00011047\U00011048\U000110be-\U000110c1\U00011141-\U00011143\U000111c5\U000111c6\U00011238\U00011239"
    r"\U0001144b\U0001144c\U000115c2\U000115c3\U00011641\U00011642\U00011944\U00011946\U00011c41\U00011c42\U00016a6e\U00016a6f]"
    r"|[\u0e01-\u0eff] ")


def good_line(line: str, words: list[str], marked: bool = True) -> bool:
    """The rules for one line with words; repeats of earlier lines and sentence marks are judged by the caller.

    ``marked`` is false where the text is known to hold no symbols and no menu marks at all.
    """
    n = len(words)
    if marked:
        if n > 2 and sum(map(words.count, MENU)) * 4 >= n:
            return False
        if sum(map(line.count, NOISE)) * 10 > len(line):
            return False
    return n < SHORT_LINE or len(set(words)) * 5 > n


def clean(text: str) -> tuple[str, int]:
    """The lines that pass, joined again, and how many words they hold."""
    seen, out, kept, paragraph = set(), [], 0, []
    marked = _MARKS.search(text) is not None
    for line in [*text.split("\n"), ""]:  # the added line ends the last paragraph
        words = line.split()
        if words:
            if good_line(line, words, marked):
                paragraph.append((line, len(words)))
            continue
        fresh = {line: n for line, n in paragraph if line not in seen}
        if not any(map(_SENTENCE.search, fresh)):
            fresh = {line: n for line, n in fresh.items() if n < SHORT_LINE}
        seen.update(fresh)
        out += fresh
        kept += sum(fresh.values())
        paragraph = []
        out.append(line)
    return "\n".join(out[:-1]), kept


def line_figures(texts: pd.Series) -> pd.DataFrame:
    """The figures named in ``FIGURES`` for each text, from a thousand texts at a time."""
    return pd.concat([_line_figures(texts.iloc[i:i + 1000]) for i in range(0, max(1, len(texts)), 1000)], ignore_index=True)


def _line_figures(texts: pd.Series) -> pd.DataFrame:
    texts = texts.fillna("")
    hashes, first = word_hashes(pa.array(texts, pa.string()))
    n_words = np.diff(first)
    runs = shingles(hashes, 3)
    inside = whole_runs(first, 3)
    repeats = np.zeros(len(texts), np.int64)
    if inside.any():  # windows of all texts at once: equal within a text when text and words agree
        text_of = rows_of(first)
        at = np.flatnonzero(inside)
        keys = mix(runs[at] + text_of[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(keys), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        hit = np.zeros(len(hashes), bool)
        for k in range(3):
            hit[at[twice] + k] = True
        repeats = np.bincount(text_of[hit], minlength=len(texts))
    rows = []
    for text in texts:
        lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        white = sum(map(text.count, " \t\n\v\f\r"))
        cleaned, kept = clean(text)
        rows.append((len(text) - white, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), kept, cleaned))
    chars, symbols, dups, kept, cleaned = zip(*rows) if rows else ((),) * 5
    return pd.DataFrame({"n_words": n_words, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": dups,
                         "n_repeat_words": repeats, "n_words_kept": kept, "clean_text": cleaned})


def judge_documents(docs: DataFrame, text: str = "text", min_words: int = 50, max_lost: float = 0.4) -> DataFrame:
    """``docs`` with a struct ``quality``: the figures, the cleaned text, ``base_failed`` and ``kept``."""
    ship_package(docs.sparkSession)
    figures = F.pandas_udf(line_figures, FIGURES)
    q = F.col("quality")
    base_failed = (q.n_words < min_words) | (100 * q.n_repeat_words > 50 * q.n_words)
    enough = q.n_words_kept >= (1 - max_lost) * q.n_words
    return (docs.withColumn("quality", figures(F.col(text)))
            .withColumn("quality", q.withField("base_failed", base_failed).withField("kept", ~base_failed & enough)))
