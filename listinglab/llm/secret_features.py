"""Candidate secret patterns and feature extraction for the random forest classifier."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    greatest,
    left,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    right,
    size,
    split,
    substring_index,
)

CONTEXT_CHARS = 48

_TOKEN, _VALUE = r"[\w+/-]", r"""[^\s"'`,;]"""
_PEM_MARKER_SUFFIX = r"[A-Z ]{1,30}PRIVATE KEY-----"
_CANDIDATE_ALTERNATIVES = (
    # A PEM private key block.
    rf"-----BEGIN{_PEM_MARKER_SUFFIX}[\w+/=\s]*+(?:-----END{_PEM_MARKER_SUFFIX})?",
    # The password in a URL.
    r"(?<=:)(?<=://[\w.-]{1,64}:)[^\s/@]{6,}+(?=@)",
    # The right-hand side of an assignment.
    rf"""(?<=[=:] ?["']?)(?!//){_VALUE}{{8,}}+""",
    # Any long token, including the dot-separated segments of a JWT.
    rf"{_TOKEN}{{16,}}+(?:\.{_TOKEN}{{16,}}+){{0,4}}={{0,2}}",
)
CANDIDATE_PATTERN = (
    rf"(?<!{_TOKEN})(?={_VALUE}{{8}})(?:{'|'.join(_CANDIDATE_ALTERNATIVES)})"
)

# Credential prefixes used by well-known providers.
PROVIDER_PREFIX_PATTERN = r"^(A[KS]IA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k[_-]|AIza|eyJ|-----BEGIN)"
# Keywords that indicate a credential, a non-secret identifier and a placeholder, respectively.
SECRET_KEYWORD_PATTERN = (
    "pass|pwd|secret|token|key|auth(?!or\\b)|bearer|credential|://[\\w.-]+:$"
)
IDENTIFIER_KEYWORD_PATTERN = (
    "sha\\d|md5|hash|digest|checksum|commit|revision|etag|public|(\\b|_|uu)id\\b"
)
PLACEHOLDER_PATTERN = (
    "example|sample|dummy|fake|placeholder|changeme|your|redacted|xxxx"
)
# Path fragments that indicate sample data and configuration files, respectively.
SAMPLE_PATH_PATTERN = "test|spec|fixture|example|sample|mock|docs?/|readme|\\.md$|lock"
CONFIG_PATH_PATTERN = (
    "\\.env|config|setting|credential|secret|deploy|\\.(ya?ml|ini|pem|tf|properties)$"
)

# Words that are common in prose and code but rarely appear in random strings.
COMMON_WORDS = """
access account admin all and api app array auth base buffer build cache call change class client
code com config connect content context control count create data date default delete detail dir
document element enable env error event example factory false field file for form from function
get handle hash header here home host http image index info ing init input insert instance inter
item json key length lib list load local log main manage map max ment message method model module
name net new none null number object option org output page param pass path place port process
property provider public query read replace request require resource response result return run
secret server service session set size source src start state status store string system table
test text that the this time tion token true type update url user util valid value var version
view with word write your
""".split()


def extract_secret_features(
    candidate: Column, before: Column, after: Column, path: Column
) -> Column:
    """Build the feature array from a `candidate`, its surrounding text and its file `path`."""
    length = greatest(F.length(candidate), lit(1))
    candidate_lower = lower(candidate)
    left_context = lower(substring_index(right(before, lit(CONTEXT_CHARS)), "\n", -1))
    right_context = lower(substring_index(left(after, lit(CONTEXT_CHARS)), "\n", 1))
    preceding_words = substring_index(left_context, " ", -3)
    common_words_pattern = "|".join(sorted(COMMON_WORDS, key=len, reverse=True))

    def matches_per_char(pattern: str) -> Column:
        return regexp_count(candidate, lit(pattern)) / length

    features = {
        "length": length,
        "transitions": matches_per_char(r"\p{Ll}++|\p{Lu}++|\d++|[^\p{Ll}\p{Lu}\d]++"),
        "digits": matches_per_char(r"\d"),
        "capitals": matches_per_char(r"\p{Lu}"),
        "separators": matches_per_char(r"[-_./:]"),
        "variety": size(array_distinct(split(candidate, ""))),
        "dictionary_coverage": 1
        - F.length(regexp_replace(candidate_lower, common_words_pattern, "")) / length,
        "has_provider_prefix": candidate.rlike(PROVIDER_PREFIX_PATTERN),
        "is_template": candidate.rlike(r"^(<|\$?\{|\$[A-Z_]+$)|[(\[]"),
        "is_assigned": left_context.rlike(r"""[=:] ?["']?$"""),
        "follows_secret_word": preceding_words.rlike(SECRET_KEYWORD_PATTERN),
        "follows_identifier_word": preceding_words.rlike(IDENTIFIER_KEYWORD_PATTERN),
        "near_stand_in_word": concat(
            preceding_words, candidate_lower, right_context
        ).rlike(PLACEHOLDER_PATTERN),
        "in_sample_path": lower(path).rlike(SAMPLE_PATH_PATTERN),
        "in_settings_path": lower(path).rlike(CONFIG_PATH_PATTERN),
    }
    return array(*(coalesce(x.cast("double"), lit(0.0)) for x in features.values()))
