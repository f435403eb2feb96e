"""Secret detection with regex rules and character-level Markov models, using only Spark SQL.

The rules cover three secret formats. To detect others, each long token is scored by the likelihood
ratio between a random-string model and an ordinary-identifier model.
"""

from collections import Counter
from math import log
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.columns import array_literal, index_range, let, text_or_empty


class Rule(NamedTuple):
    """Regex rule for leftmost non-overlapping matches whose ``group`` has at least ``min_chars``."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_chars=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Matches the candidate tokens scored by the Markov models.
CANDIDATE_RULE = Rule("random", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")

_CHARACTER_CLASSES = (ascii_lowercase, ascii_uppercase, digits, "+/_-")
_ASCII_SIZE = 128
# Common words in code identifiers, which a prose corpus may lack.
_CODE_WORDS = """
    account address application buffer builder cache callback check client column config connection
    context controller count create current data default delete event exception factory file format
    get group handler index input item job key length list load manager max message module name
    number object output page path query queue read request response result service session set size
    start status string system table test text time type update user value version view window write
""".split()


class MarkovModels(NamedTuple):
    """Log ratio of secret to identifier transition probability for each ASCII bigram."""

    log_ratios: list[float]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score an ASCII token. Positive values indicate a likely random string."""
        bigrams = _encode_bigrams(token)
        return let(
            array_literal(self.log_ratios, "double"),
            lambda lookup: F.aggregate(
                bigrams, F.lit(0.0), lambda acc, bigram: acc + lookup[bigram]
            ),
        )


def train(samples_df: DataFrame) -> MarkovModels:
    """Fit both models on a string ``sample`` column and a boolean ``secret`` label.

    Rows containing nulls are ignored. With no samples, every token's log-likelihood ratio is zero.
    The number of counts collected to the driver is bounded by the number of ASCII bigrams per label.
    """
    ascii_only = F.regexp_replace("sample", r"[^\x00-\x7F]", " ")
    bigrams_df = samples_df.select(
        "secret", F.explode(_encode_bigrams(ascii_only)).alias("pair")
    )
    counts = {True: Counter(), False: Counter()}
    for is_secret, bigram, count in (
        bigrams_df.dropna().groupBy("secret", "pair").count().collect()
    ):
        counts[is_secret][chr(bigram // _ASCII_SIZE), chr(bigram % _ASCII_SIZE)] = count
    secret_probs = _transition_probabilities(counts[True])
    identifier_probs = _transition_probabilities(counts[False])
    log_ratios = [0.0] * _ASCII_SIZE**2
    for (first, second), prob in secret_probs.items():
        log_ratios[ord(first) * _ASCII_SIZE + ord(second)] = log(
            prob / identifier_probs[first, second]
        )
    return MarkovModels(log_ratios)


def _transition_probabilities(counts: Counter) -> dict[tuple[str, str], float]:
    """Average the Laplace-smoothed character and character-class transition probabilities.

    The class term helps the model generalise to identifiers in languages absent from the samples.
    """
    alphabet = "".join(_CHARACTER_CLASSES)
    totals = {
        first: sum(counts[first, second] + 1 for second in alphabet)
        for first in alphabet
    }
    probs = {}
    for from_class in _CHARACTER_CLASSES:
        for to_class in _CHARACTER_CLASSES:
            bigrams = [(first, second) for first in from_class for second in to_class]
            class_prob = sum(counts[bigram] + 1 for bigram in bigrams) / sum(
                map(totals.get, from_class)
            )
            for bigram in bigrams:
                probs[bigram] = (
                    (counts[bigram] + 1) / totals[bigram[0]]
                    + class_prob / len(to_class)
                ) / 2
    return probs


def generate_labelled_samples(docs_df: DataFrame, max_phrases: int = 5000) -> DataFrame:
    """Generate synthetic samples for :func:`train` from an unlabelled corpus.

    Up to ``max_phrases`` three-word phrases are sampled by hash, at most one per document. Negatives
    are the phrases in common identifier styles; positives are their hashes in common key encodings.
    """
    text = text_or_empty()
    phrase = F.col("phrase")
    phrase_hash = F.col("draw")
    start_pos = F.pmod(F.hash(text), F.greatest(F.length(text) - 80, F.lit(1))) + 1
    match = F.regexp_extract(F.substr(text, start_pos), r"(?: [a-z]{2,12}){3}(?= )", 0)
    phrases_df = docs_df.select(
        F.explode(F.array(F.trim(match))).alias("phrase")
    ).where(phrase != "")
    hashed_df = phrases_df.distinct().withColumn("draw", F.xxhash64(phrase))
    sampled_df = hashed_df.orderBy(phrase_hash).limit(max_phrases)

    def pick_code_word(salt: int) -> Column:
        return F.get(
            F.lit(_CODE_WORDS),
            F.pmod(F.hash(phrase_hash, F.lit(salt)), F.lit(len(_CODE_WORDS))),
        )

    spaced = F.concat_ws(" ", pick_code_word(0), phrase, pick_code_word(1))
    pascal_case = F.replace(F.initcap(spaced), F.lit(" "))
    joined = [F.replace(spaced, F.lit(" "), F.lit(sep)) for sep in ("", "_", "-", "/")]
    numeric_suffix = F.pmod(phrase_hash, F.lit(3000)).cast("string")
    identifiers = [
        *joined,
        *map(F.upper, joined[:2]),
        pascal_case,
        F.concat(pick_code_word(2), pascal_case, F.right(numeric_suffix, F.lit(2))),
        F.concat_ws("_", joined[1], numeric_suffix),
        *(
            F.concat(F.lit(2 * sep), identifier)
            for sep, identifier in zip("_-/", joined[1:])
        ),
    ]

    def compute_digest(salt: int) -> Column:
        return F.sha2(F.concat(phrase, F.lit(str(salt))), 256)

    def build_base64_key(salt: int, altchars: str) -> Column:
        return F.translate(F.base64(F.unhex(compute_digest(salt))), "+/=", altchars)

    keys = [
        F.left(compute_digest(0), F.lit(32)),
        F.upper(F.left(compute_digest(1), F.lit(32))),
        build_base64_key(2, "+/"),
        build_base64_key(3, "-_"),
        build_base64_key(4, ""),
        F.upper(build_base64_key(5, "")),
        F.lower(build_base64_key(6, "")),
    ]
    samples = (
        F.struct(sample.alias("sample"), F.lit(is_secret).alias("secret"))
        for is_secret, variants in ((False, identifiers), (True, keys))
        for sample in variants
    )
    return sampled_df.select(F.inline(F.array(*samples)))


def scan_secrets(
    docs_df: DataFrame, models: MarkovModels, min_ratio: float = 6.0
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans`` as (``kind``, ``start``, ``end``) structs.

    Spans cover full matches of :data:`RULES`, plus :data:`CANDIDATE_RULE` matches with a
    log-likelihood ratio of at least ``min_ratio``. Spans of different kinds may overlap. Offsets are
    zero-based, end-exclusive and in code points. Spans are sorted by start, then rule order. Null or
    empty text has no spans. Rows are independent, so null and duplicate IDs are preserved.
    """
    text = text_or_empty()

    def find_spans(rank: int, rule: Rule) -> Column:
        def is_secret(match: Column) -> Column:
            if rule is CANDIDATE_RULE:
                return models.log_likelihood_ratio(match.value) >= min_ratio
            return F.length(match.value) >= rule.min_chars

        def to_span(match: Column) -> Column:
            return F.struct(
                match.start.alias("start"),
                F.lit(rank).alias("rank"),
                match.end.alias("end"),
                F.lit(rule.kind).alias("kind"),
            )

        return F.transform(F.filter(_find_matches(text, rule), is_secret), to_span)

    def drop_rank(span: Column) -> Column:
        return F.struct(*(span[name].alias(name) for name in ("kind", "start", "end")))

    sorted_spans = F.sort_array(
        F.concat(*(find_spans(*entry) for entry in enumerate([*RULES, CANDIDATE_RULE])))
    )
    return docs_df.select("doc_id", F.transform(sorted_spans, drop_rank).alias("spans"))


def _encode_bigrams(token: Column) -> Column:
    """Encode each character bigram of an ASCII string as an integer."""

    def encode_bytes(data: Column) -> Column:
        def get_char_code(i: Column) -> Column:
            return F.ascii(F.substring(data, i + 1, 1).cast("string"))

        indices = index_range(F.octet_length(data) - 1)
        return F.transform(
            indices, lambda i: get_char_code(i) * _ASCII_SIZE + get_char_code(i + 1)
        )

    return let(token.cast("binary"), encode_bytes)


def _find_matches(text: Column, rule: Rule) -> Column:
    """Return each match's ``value``, with ``start`` and ``end`` derived from match and gap lengths."""
    pattern = F.lit(rule.pattern)

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = _prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        values = (
            F.regexp_extract_all(text, pattern, rule.group) if rule.group else matches
        )
        return let(
            F.struct(values.alias("values"), ends.alias("ends")),
            lambda match_info: F.transform(
                matches,
                lambda match, i: F.struct(
                    match_info["values"][i].alias("value"),
                    (match_info.ends[i] - F.length(match)).alias("start"),
                    match_info.ends[i].alias("end"),
                ),
            ),
        )

    return let(
        F.regexp_extract_all(text, pattern, 0),
        lambda matches: F.when(F.size(matches) > 0, add_offsets(matches)).otherwise(
            F.array()
        ),
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan, since appending to an array is quadratic."""

    def add_shifted(sums: Column, offset: Column) -> Column:
        updated = F.transform(
            sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - offset))
        )
        return F.when(offset < F.size(sums), updated).otherwise(sums)

    return F.aggregate(F.lit([2**power for power in range(31)]), values, add_shifted)
