"""Licence detection using a positional inverted index of rare words and native column expressions only.

The index maps the highest-IDF words of each template (its anchors) to their template and position.
Each occurrence of an anchor in a text votes for a template and the start position it implies.
Positions with enough votes are candidates, and candidates that contain all required key phrases
are matches. Each text is scanned within its own row, so there is no shuffle.

The index is shipped to tasks as a few array literals, with the postings stored as a hash table. The plan
therefore has the same expressions, and each word costs one lookup, regardless of the number of templates.
"""

import math
import re
import string
import zlib
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    exists,
    flatten,
    floor,
    forall,
    get,
    greatest,
    lit,
    ln,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from halfstar.llm.documents import array_literal
from halfstar.llm.license_templates import TEMPLATES, LicenseTemplate

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Anchor words indexed per template (exact text or variable notice), and how many must align for a candidate.
_EXACT_ANCHORS = 2
_NOTICE_ANCHORS = 8
_NOTICE_QUORUM = 3

# Allowed length difference, in words, between a variable notice and its template.
_SLACK = 8

# Every task holds a copy of the index, so the total template size is capped.
MAX_TEMPLATE_BYTES = 8 * 2**20

_BUCKETS_PER_WORD = 4


def _tokenize(text: str | None) -> list[str]:
    return re.findall(
        WORD,
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        ),
    )


class LicenseIndex:
    """Positional index of each template's rarest words. Numbers are common in other text, so they are chosen last."""

    def __init__(self, templates: Sequence[LicenseTemplate] = TEMPLATES):
        self.templates = list(templates)
        self._wordings = [_tokenize(template.text) for template in templates]
        if not (self._wordings and all(self._wordings)):
            raise ValueError("there must be templates, and each needs a word")
        self._holders = Counter(word for words in self._wordings for word in set(words))
        self.idf = {
            word: math.log(1 + len(templates) / doc_freq)
            for word, doc_freq in self._holders.items()
        }

        self.postings: dict[str, list[tuple[int, int]]] = defaultdict(list)
        self._quorums = []
        for template_id, (template, words) in enumerate(zip(templates, self._wordings)):
            sort_keys = [
                (word.isdigit(), -self.idf[word], -len(word)) for word in words
            ]
            ranked_positions = sorted(range(len(words)), key=sort_keys.__getitem__)
            anchors = ranked_positions[
                : _NOTICE_ANCHORS if template.key_phrases else _EXACT_ANCHORS
            ]
            self._quorums.append(min(len(anchors), _NOTICE_QUORUM))
            for pos in anchors:
                self.postings[words[pos]].append((template_id, pos))

    @classmethod
    def from_table(
        cls,
        templates_df: DataFrame,
        base_templates: Sequence[LicenseTemplate] = TEMPLATES,
    ) -> "LicenseIndex":
        """Build an index from ``base_templates`` followed by the rows of ``templates_df`` in sorted order.

        Only ``label``, ``text`` and ``key_phrases`` are read. Rows with a null label or no words are dropped,
        as are phrases with no words, and rows are deduplicated. A table larger than ``MAX_TEMPLATE_BYTES``
        raises ``ValueError`` before it is collected.
        """
        df = templates_df.select(
            "label", "text", col("key_phrases").cast("array<string>")
        )
        df = df.dropna(subset=["label", "text"]).distinct()
        size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
        if size_bytes > MAX_TEMPLATE_BYTES:
            raise ValueError(
                f"{size_bytes} bytes of templates exceed {MAX_TEMPLATE_BYTES}; scan with a part at a time"
            )
        rows = {
            (label, text, tuple(filter(_tokenize, phrases or ())))
            for label, text, phrases in df.collect()
        }
        return cls(
            list(
                dict.fromkeys(
                    [
                        *base_templates,
                        *(
                            LicenseTemplate(*row)
                            for row in sorted(rows)
                            if _tokenize(row[1])
                        ),
                    ]
                )
            )
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words`` and all ``matches`` in the full text of each row, ordered by start position.

        Each match has the ``template`` index, its ``label``, a 0-based ``start`` word offset and a
        ``score``: the fraction of the template's IDF weight found at the expected positions. Null and
        empty texts have no words and no matches. Every input row yields one output row, including
        duplicates and null ids, and empty input gives empty output. Other columns are ignored, so
        their names cannot conflict.
        """
        lowercase_text = translate(
            coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
        )
        words = col("words")
        return (
            docs.select(
                "doc_id",
                regexp_extract_all(lowercase_text, lit(WORD), 0).alias("words"),
            )
            .withColumn("votes", self._votes(words))
            .withColumn("found", self._verified(words, self._candidates(col("votes"))))
            .select(
                "doc_id",
                size(words).cast("long").alias("n_words"),
                _deduplicate_matches(col("found")).alias("matches"),
            )
        )

    def _votes(self, words: Column) -> Column:
        """Return sorted votes, one per posting of each indexed word, encoded as ``start * n_templates + template_id``."""
        n_templates = len(self.templates)
        buckets = [{} for _ in range(_BUCKETS_PER_WORD * len(self.postings))]
        for word, postings in self.postings.items():
            buckets[zlib.crc32(word.encode()) % len(buckets)][word] = [
                template_id - pos * n_templates for template_id, pos in postings
            ]
        hash_table = array_literal(
            [bucket or None for bucket in buckets], "map<string, array<bigint>>"
        )

        def lookup_votes(word: Column, pos: Column) -> Column:
            offsets = get(
                hash_table, (crc32(word.cast("binary")) % len(buckets)).cast("int")
            )[word]
            return transform(
                offsets, lambda offset: pos.cast("long") * n_templates + offset
            )

        votes = array_compact(transform(words, lookup_votes))
        return sort_array(flatten(votes))

    def _candidates(self, votes: Column) -> Column:
        """Return the ``template`` and ``start`` of each distinct vote that reaches its template's quorum."""
        n_templates = lit(len(self.templates))
        quorums = array_literal(self._quorums, "int")

        def decode_template(vote: Column) -> Column:
            return pmod(vote, n_templates).cast("int")

        def decode_start(vote: Column) -> Column:
            return floor(vote / n_templates).cast("int")

        accepted_votes = F.filter(
            votes,
            lambda vote, i: get(votes, i + quorums[decode_template(vote)] - 1) == vote,
        )
        return transform(
            array_distinct(accepted_votes),
            lambda vote: struct(
                decode_template(vote).alias("template"),
                decode_start(vote).alias("start"),
            ),
        )

    def _verified(self, words: Column, candidates: Column) -> Column:
        template_tokens = self._wordings
        labels = array_literal(
            [template.label for template in self.templates], "string"
        )
        slacks = array_literal(
            [_SLACK if template.key_phrases else 0 for template in self.templates],
            "int",
        )
        phrases = array_literal(
            [_padded_phrases(template) for template in self.templates], "array<string>"
        )
        lengths = array_literal([len(tokens) for tokens in template_tokens], "int")
        total_weights = array_literal(
            [sum(self.idf[word] for word in tokens) for tokens in template_tokens],
            "double",
        )
        doc_freqs = array_literal(
            [[self._holders[word] for word in tokens] for tokens in template_tokens],
            "array<int>",
        )

        def has_key_phrases(candidate: Column) -> Column:
            template_id = candidate["template"]
            start = candidate["start"]
            window_start = greatest(start - slacks[template_id], lit(0))
            window_end = start + lengths[template_id] + slacks[template_id]
            window_text = concat(
                lit(" "),
                array_join(
                    F.slice(words, window_start + 1, window_end - window_start), " "
                ),
                lit(" "),
            )
            return forall(
                phrases[template_id], lambda phrase: window_text.contains(phrase)
            )

        def score_candidate(candidate: Column) -> Column:
            template_id = candidate["template"]
            start = candidate["start"]

            def mismatch_penalty(word: Column, pos: Column) -> Column:
                idf = ln(1 + len(template_tokens) / doc_freqs[template_id][pos])
                return when(get(words, start + pos) == word, 0.0).otherwise(idf)

            penalties = transform(
                array_literal(template_tokens, "array<string>")[template_id],
                mismatch_penalty,
            )
            total_penalty = aggregate(
                penalties, lit(0.0), lambda acc, penalty: acc + penalty
            )
            return struct(
                template_id.alias("template"),
                labels[template_id].alias("label"),
                greatest(start, lit(0)).cast("long").alias("start"),
                (1 - total_penalty / total_weights[template_id]).alias("score"),
                slacks[template_id].alias("slack"),
            )

        return transform(F.filter(candidates, has_key_phrases), score_candidate)


def _padded_phrases(template: LicenseTemplate) -> list[str]:
    """Return the phrases a match must contain, padded with spaces so that only whole words match."""
    return [
        f" {' '.join(_tokenize(phrase))} "
        for phrase in template.key_phrases or [template.text]
    ]


def _deduplicate_matches(matches: Column) -> Column:
    """Deduplicate nearby matches of the same template, keeping the highest score and then the earliest start.

    Inserted words can make a single notice align at two nearby start positions.
    """

    def has_better_match(match: Column, i: Column) -> Column:
        nearby_matches = F.slice(
            matches, greatest(i - _SLACK, lit(0)) + 1, 2 * _SLACK + 1
        )
        return exists(
            nearby_matches,
            lambda other: (other["template"] == match["template"])
            & (F.abs(other["start"] - match["start"]) <= match["slack"])
            & when(
                other["score"] == match["score"], other["start"] < match["start"]
            ).otherwise(other["score"] > match["score"]),
        )

    return transform(
        F.filter(matches, lambda match, i: ~has_better_match(match, i)),
        lambda match: match.dropFields("slack"),
    )
