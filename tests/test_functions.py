import hashlib
import hmac
import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.functions import links, numbers, text
from quayside.functions.privacy import pseudonymize
from quayside.functions.sections import CV_MARKERS, replace_sections
from quayside.functions.templates import render_template
from tests import brute_force
from tests.support import evaluate

few_large_examples = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def fixed_size_lists(elements):
    return st.lists(elements, min_size=60, max_size=60)


def joined_strings(fragments, separator=""):
    return st.lists(st.sampled_from(fragments), max_size=10).map(separator.join)


NAMES = joined_strings(
    [*"aZ9 -_'&.\t\néÉßǆİΣ日א", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}"]
)
# Synthetic valid and invalid UTF-8 byte sequences, used to build deliberately corrupted text.
BYTE_PIECES = "61 00 6e 72 0d 0a c3 a9 efbfbd efbf f09f eda080 ff".split()
CV_LINES = [
    *CV_MARKERS,
    f"{CV_MARKERS.experience} Acme",
    "text",
    "",
    " \t",
    "---",
    " ## Profile",
]


@few_large_examples
@given(fixed_size_lists(NAMES))
def test_name_normalization_matches_python(names):
    lowercase_names = [name.lower() for name in names]
    assert evaluate(text.fold, names) == [name.strip().lower() for name in names]
    assert evaluate(text.file_slug, names) == [
        re.sub(r"\W", "_", name) for name in lowercase_names
    ]
    assert evaluate(text.repo_slug, names) == [
        "-".join(re.findall("[a-z0-9]+", name)) for name in lowercase_names
    ]


def test_title_case_capitalizes_each_letter_sequence():
    names = ["st. ab's-on-sea", "1.fc köln 09", "étoile", "ǆa", "  a1b", "", None]
    expected = ["St. Ab'S-On-Sea", "1.Fc Köln 09", "Étoile", "ǅa", "  A1B", "", None]
    assert evaluate(text.title_case, names) == expected


@few_large_examples
@given(fixed_size_lists(joined_strings(BYTE_PIECES).map(bytes.fromhex)))
def test_decode_text_drops_only_invalid_bytes(payloads):
    assert evaluate(text.decode_text, payloads, "BINARY") == list(
        map(brute_force.decode, payloads)
    )


def test_html_is_escaped_once():
    assert evaluate(text.escape_html, ['<a b="\'">&lt;']) == [
        "&lt;a b=&quot;'&quot;&gt;&amp;lt;"
    ]


def test_coerce_int_truncates_toward_zero_and_defaults_to_zero():
    valid = {
        "7": 7,
        "7.9": 7,
        "-7.9": -7,
        "1e2": 100,
        " +3 ": 3,
        ".5e1": 5,
        "-2147483648": -(2**31),
    }
    invalid = [
        "7d",
        "x",
        "",
        None,
        "NaN",
        "Infinity",
        "0x10",
        "2147483648",
        "1e400",
        "1 2",
        "-",
    ]
    assert evaluate(numbers.coerce_int, [*valid, *invalid]) == [
        *valid.values(),
        *[0] * len(invalid),
    ]


def test_year_and_date_parsing_requires_exact_format():
    years = ["1902", "0042", "c. 1900", "19020", "1902\n", "", None]
    assert evaluate(numbers.parse_year, years) == [
        1902,
        42,
        None,
        None,
        None,
        None,
        None,
    ]
    dates = [
        "2024-02-29",
        "2025-02-29",
        "2025-1-5",
        "2025-01-05 ",
        "2025-01-05T10:00",
        "2025",
    ]
    assert evaluate(numbers.parse_date, dates) == [
        date(2024, 2, 29),
        None,
        None,
        None,
        None,
        None,
    ]


def test_listing_id_is_extracted_from_supported_url_formats():
    ids_by_url = {
        "https://jobs.example/jobs/view/data-engineer-4012/?from=list": "4012",
        "https://jobs.example/jobs/view/004012": "004012",
        "https://jobs.example/jobs/view/b2b-role-55": "2",
        "https://jobs.example/jobs/search/?currentJobId=4012&page=3": "4012",
        "https://jobs.example/7/?currentJobId=x&currentJobId=9/view/none": "9",
        "https://jobs.example/jobs/VIEW/4012": None,
        "https://jobs.example": None,
    }
    assert evaluate(links.listing_id, list(ids_by_url)) == list(ids_by_url.values())


def test_url_queries_and_fragments_are_stripped():
    urls = ["a/b?c#d", "a/b#c?d", "a/b", None]
    assert evaluate(links.without_query, urls) == ["a/b", "a/b#c", "a/b", None]
    assert evaluate(links.without_query_or_fragment, urls) == [
        "a/b",
        "a/b",
        "a/b",
        None,
    ]


def test_render_template_treats_values_as_literals():
    rendered = evaluate(
        lambda value: render_template("{{{a}}} 100% {a}", a=value),
        ["{a} %s $1 \\", None],
    )
    assert rendered == ["{{a} %s $1 \\} 100% {a} %s $1 \\", "{} 100% "]


def test_render_template_raises_on_unknown_field():
    with pytest.raises(ValueError, match="salary"):
        render_template("{salary}", title=F.lit("x"))


@pytest.mark.parametrize(("summary", "bullets"), [("New\n", ["one", ""]), (" ", [])])
@few_large_examples
@given(documents=fixed_size_lists(joined_strings(CV_LINES, "\n")))
def test_replace_sections_matches_reference(documents, summary, bullets):
    bullets_col = F.lit(bullets).cast("array<string>")
    rewritten = evaluate(
        lambda cv: replace_sections(cv, F.lit(summary), bullets_col), documents
    )
    assert rewritten == [
        brute_force.rewrite_cv(cv, summary, bullets) for cv in documents
    ]


def test_replace_sections_preserves_dates_and_other_sections():
    summary, skills, job, next_job = CV_MARKERS
    input_lines = [
        "# Name",
        summary,
        "old",
        "",
        "---",
        "",
        skills,
        "SQL",
        job,
        "2020",
        "* old",
        "",
        next_job,
    ]
    expected_lines = [
        "# Name",
        summary,
        "new",
        "",
        skills,
        "SQL",
        job,
        "2020",
        "* a",
        "* b",
        "",
        next_job,
    ]
    rewritten = evaluate(
        lambda cv: replace_sections(cv, F.lit("new"), F.lit(["a", "b"])),
        ["\n".join(input_lines)],
    )
    assert rewritten == ["\n".join(expected_lines)]


# Dummy secrets, for testing only.
@pytest.mark.parametrize("secret", ["short", "long" * 40])
def test_pseudonymize_matches_hmac_sha256(secret):
    expected = hmac.new(secret.encode(), b"-42", hashlib.sha256).hexdigest()
    assert evaluate(
        lambda user_id: pseudonymize(user_id, secret), [-42, None], "BIGINT"
    ) == [expected, None]
