"""Tests that rendered pages list every finding once, in order, and escape any markup it contains."""

import re
from xml.etree import ElementTree

import pytest

from tests.support import day_timestamp
from vulnlake.errors import InputError
from vulnlake.plans.reporting.findings import findings_pages

# Synthetic finding that attempts markup injection.
MALICIOUS_FINDING = {
    "finding_id": 1,
    "scan_id": 7,
    "repo": "shop/web",
    "scanner": "lines",
    "scanned_at": day_timestamp(0),
    "file_path": "a</code>_b_.js",
    "vuln_type": "<script>alert(1)</script>\n# 100%s",
    "code_snippet": '</pre><img src="x">&lt;\n```\n## 2. CRITICAL',
}


def parse_sections(page):
    return ElementTree.fromstring(page["document"]).iter("section")


def test_html_pages_match_findings_report(supplied):
    pages = sorted(
        supplied.rows(findings_pages, page_size=7),
        key=lambda page: (page["scan_id"], page["page"]),
    )
    headings = [
        (page["scan_id"], section.findtext("h2"))
        for page in pages
        for section in parse_sections(page)
    ]
    report = sorted(
        supplied.specified_rows("findings_report"),
        key=lambda row: (row["scan_id"], row["place"]),
    )
    assert headings == [
        (row["scan_id"], "{place}. {level}: {title} ({cwe})".format(**row))
        for row in report
    ]
    assert all(page["findings"] == 7 or page["page"] == page["pages"] for page in pages)
    assert max(page["pages"] for page in pages) > 1


@pytest.fixture
def hostile(lake):
    lake.put("scan_findings", [MALICIOUS_FINDING])
    lake.put("cwe_catalog", [])
    return lake


def test_html_escapes_markup(hostile):
    (page,) = hostile.rows(findings_pages)
    (section,) = parse_sections(page)
    assert [element.tag for element in section.iter()] == [
        "section",
        "h2",
        "p",
        "code",
        "p",
        "pre",
    ]
    assert section.findtext("pre") == MALICIOUS_FINDING[
        "code_snippet"
    ] and MALICIOUS_FINDING["vuln_type"] in section.findtext("h2")
    assert "CRITICAL: 0, HIGH: 0, MEDIUM: 0, LOW: 0, UNKNOWN: 1" in page["document"]


def test_markdown_escapes_markup(hostile):
    (page,) = hostile.rows(findings_pages, layout="markdown")
    assert re.findall(r"(?m)^#.*", page["document"]) == [
        "# Scan 7, page 1 of 1",
        r"## 1. UNKNOWN: \<script\>alert(1)\</script\> \# 100%s (CWE-Unknown)",
    ]
    assert (
        "\n".join(re.findall(r"(?m)^    (.*)", page["document"]))
        == MALICIOUS_FINDING["code_snippet"]
    )


def test_unknown_layout_raises_input_error(hostile):
    with pytest.raises(InputError, match="html or markdown"):
        hostile.run(findings_pages, layout="pdf")
