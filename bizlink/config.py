"""Default parameters of cleaning and linking.

The word lists, suffixes and code tables below are the published matching
policy for Australian business names and `.au` domains. Every operator takes
them as arguments, so another register or country only needs new values.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Noise words removed from registered business names before keying (whole words only).
NOISE_WORDS = (
    "au", "australia", "australian", "co", "company", "corp", "corporation", "group",
    "holding", "holdings", "inc", "incorporated", "international", "intl", "limited",
    "ltd", "private", "proprietary", "pty", "public", "pvt",
)

# Common abbreviations in registered names and the words they stand for, expanded
# (whole words, case-insensitive) before keying when abbreviation expansion is on.
ABBREVIATIONS = {
    "assoc": "associates",
    "aust": "australia",
    "bros": "brothers",
    "ctr": "centre",
    "dept": "department",
    "eng": "engineering",
    "hldgs": "holdings",
    "intl": "international",
    "mgmt": "management",
    "mfg": "manufacturing",
    "natl": "national",
    "prop": "proprietary",
    "svcs": "services",
    "tech": "technology",
}

# Stop words dropped from the words of a domain name.
DOMAIN_STOP_WORDS = ("and", "at", "by", "for", "in", "of", "or", "the", "to", "with")

# Generic business terms: a candidate pair containing one (even inside a word) is rejected.
GENERIC_TERMS = (
    "cafe", "company", "group", "hotel", "insurance", "restaurant", "service", "shop", "store",
)

# Second-level `.au` suffixes a crawled domain must end in.
DOMAIN_SUFFIXES = (".com.au", ".edu.au", ".gov.au", ".net.au", ".org.au")

# Host prefixes removed once from the front of a domain before keying.
HOST_PREFIXES = ("www.", "m.", "mobile.")

# Register status codes and their standard names.
STATUS_NAMES = {"ACT": "Active", "CAN": "Cancelled"}

# Register entity types that are shortened to their standard names.
ENTITY_TYPE_NAMES = {
    "Australian Private Company": "Private Company",
    "Australian Public Company": "Public Company",
}

# State and territory codes with their full names, used for validation and addresses.
STATE_NAMES = {
    "ACT": "Australian Capital Territory",
    "NSW": "New South Wales",
    "NT": "Northern Territory",
    "QLD": "Queensland",
    "SA": "South Australia",
    "TAS": "Tasmania",
    "VIC": "Victoria",
    "WA": "Western Australia",
}

# Common Crawl release read by default, the TLDs kept and the number of manifest shards scanned.
DEFAULT_CRAWL = "CC-MAIN-2025-38"
DEFAULT_TLDS = ("au",)
DEFAULT_MAX_SHARDS = 300
HTML_MIME = "text/html"

# Fixed processing time used when a caller does not pass one, so that reruns compare equal.
DEFAULT_RUN_TS = _dt.datetime(2025, 10, 1, 0, 0, 0)

# Stored column length limits of the keyed tables.
LENGTH_LIMITS = {
    "postcode": 10,
    "abn": 11,
    "match_type": 20,
    "entity_status": 50,
    "state": 50,
    "extracted_index": 50,
    "entity_type": 100,
    "domain": 255,
    "entity_name": 500,
    "web_key": 500,
}


@dataclass(frozen=True)
class LinkConfig:
    """Parameters of fuzzy linking.

    threshold: a candidate needs hybrid score >= threshold.
    k: candidates retrieved per registry name before rescoring and vetoes.
    semantic_weight / lexical_weight: blend of trigram cosine and trigram Jaccard.
    ngram: length of character n-grams.
    block_size: names per block in the blocked all-pairs search; bounds task memory.
    knn_floors: floors of the threshold stages of the plain top-k search;
        names still short of k partners after them are searched against all
        names. Empty (the default) means all-pairs for every name: on business
        names a stage at 0.5 settles about two thirds of the names but saves
        only about half of the pair work, which does not pay for its passes.
    encoder: name of the encoder reported in audits.
    """

    threshold: float = 0.9
    k: int = 5
    semantic_weight: float = 0.7
    lexical_weight: float = 0.3
    ngram: int = 3
    block_size: int = 16_384
    knn_floors: tuple = ()
    encoder: str = "trigram"
    generic_terms: tuple = field(default=GENERIC_TERMS)
