"""Key expressions for postings, sites and employers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsieve.functions.text import normalize_text, strip

# Legal entity suffixes in company names.
LEGAL_SUFFIXES = ("pvt", "private", "ltd", "limited", "llp", "inc")


def posting_key(
    title: Column | str, company: Column | str, url: Column | str
) -> Column:
    """Return the `job_id` hash key, or null if any input is null. Only `url` is case-sensitive."""
    return F.md5(F.concat(normalize_text(title), normalize_text(company), strip(url)))


def fingerprint(text: Column | str) -> Column:
    """Return a 16-byte hash of the text for use as a compact grouping or join key."""
    return F.unhex(F.md5(text))


def url_host(url: Column | str) -> Column:
    """Return the lowercase host, or '' if the URL has no scheme. Malformed URLs do not raise."""
    return F.lower(F.regexp_extract(url, r"://([^/:?#]*)", 1))


def name_form(company: Column | str) -> Column:
    """Normalize a company name to lowercase letters and digits, removing legal suffixes."""
    words = F.trim(F.regexp_replace(F.lower(company), r"[^\p{L}\p{N}]+", " "))
    suffix_pattern = "|".join(LEGAL_SUFFIXES)
    return F.regexp_replace(words, rf"(?: (?:{suffix_pattern})(?= |\z))++\z| ", "")
