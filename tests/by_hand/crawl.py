"""Row-by-row reference implementation of link scoring, page parsing and response classification."""

import re
from html.parser import HTMLParser
from urllib.parse import parse_qs, unquote, urljoin, urlsplit

from basketwatch import rules

URL_CHARS_PATTERN = r"""[^'"\s<>]+"""
FILE_SUFFIX_PATTERN = (
    rf"(?:\.pdf|\.csv|\.xlsx|\.xls|contentdetail\?contentId={URL_CHARS_PATTERN})"
)
EXPORT_SUFFIX_PATTERN = (
    rf"/financial-products/etfs/holdings/main/holdings/0\?{URL_CHARS_PATTERN}"
)
EMBEDDED_URL_PATTERNS = [
    prefix + URL_CHARS_PATTERN + ending
    for ending in (FILE_SUFFIX_PATTERN, EXPORT_SUFFIX_PATTERN)
    for prefix in ("https?://", "/")
]

# Patterns for extracting the fund ticker from a page, most reliable first.
TICKER_PATTERNS = [
    r"\A\s*([a-z]{1,6})\s*\Z",
    *(rf"\b{label}\s*[:：]?\s*([a-z]{{1,6}})\b" for label in ("fund ticker", "ticker")),
    *(rf'"{name}"\s*[:=]\s*"([a-z]{{1,6}})"' for name in ("ticker", "symbol")),
    r"\b([a-z]{1,6})\s+fund description\b",
]


def contains_any(text, phrases):
    return any(phrase in text for phrase in phrases)


def suffix(path):
    stem, _, extension = path.rpartition("/")[2].rpartition(".")
    return f".{extension.lower()}" if stem and extension else None


class Link:
    def __init__(self, url, text=None, content_type=None):
        parts = urlsplit(url)
        content_type = (content_type or "").lower()
        path = parts.path.lower()
        is_portal_host = rules.PORTAL_HOST in parts.netloc.lower()
        actions = [action.lower() for action in parse_qs(parts.query).get("action", [])]
        self.portal_page = (
            is_portal_host
            and rules.PORTAL_PRODUCT_PATH in path
            and path.endswith(".html")
        )
        self.portal_download = (
            is_portal_host
            and rules.PORTAL_EXPORT_PATH in path
            and actions[:1] == ["download"]
        )
        self.browser_page = (
            rules.BROWSER_HOST in parts.netloc.lower()
            and rules.BROWSER_PAGE_PATH in path
        )
        self.file = path.endswith(rules.DOWNLOAD_EXTENSIONS) or self.portal_download
        self.direct = contains_any(
            f"{url.lower()}?",
            [
                *(f"{extension}?" for extension in rules.DOWNLOAD_EXTENSIONS),
                *rules.DIRECT_LINK_HINTS,
            ],
        )
        self.binary = contains_any(content_type, rules.BINARY_CONTENT_TYPES)
        self.routes = (
            ["browser"] if self.browser_page else ["direct"] * self.direct
        ) + ["static", "browser"]
        search_text = f"{url} {text or ''} {content_type}".lower()
        self.wording = search_text
        self.score = (
            sum(
                points
                for phrase, points in rules.LINK_PHRASE_POINTS.items()
                if phrase in search_text
            )
            - 90 * sum(phrase in search_text for phrase in rules.LITERATURE_PHRASES)
            + 120 * bool({"holding", "holdings"} & set(re.findall(r"\w+", search_text)))
            + 260 * self.portal_download
            + 45 * self.file
            + 35 * self.binary
        )


class Page(HTMLParser):
    def __init__(self, row):
        super().__init__()
        self.job_id = row["job_id"]
        self.url = row["url"]
        html = row["html"] or ""
        self._found, self._pieces = [], []
        self.feed(html)
        self.close()
        self.anchors = [
            (self._absolute(href), " ".join(filter(None, map(str.strip, text_parts))))
            for href, text_parts in self._found
            if href
        ]
        matches = (
            match
            for pattern in EMBEDDED_URL_PATTERNS
            for match in re.findall(pattern, html, re.I)
        )
        self.embedded = list(dict.fromkeys(map(self._absolute, matches)))
        ticker_candidates = [
            candidate.upper()
            for text in (row["page_name"], html)
            for pattern in TICKER_PATTERNS
            for candidate in re.findall(pattern, text, re.I)[:1]
        ]
        self.ticker = next(
            (
                candidate
                for candidate in ticker_candidates
                if candidate not in rules.TICKER_STOPWORDS
            ),
            None,
        )
        queries = [
            f"audienceType={audience}&" for audience in rules.PORTAL_AUDIENCES
        ] + [""]
        self.exports = [
            urljoin(
                self.url,
                f"/us{rules.PORTAL_EXPORT_PATH}0?action=download&{query}ticker={self.ticker}",
            )
            for query in queries
            if self.ticker and Link(self.url).portal_page
        ]

    def _absolute(self, link):
        return urljoin(self.url, link).partition("#")[0]

    def handle_starttag(self, tag, attributes):
        self.handle_endtag(tag)
        if tag == "a":
            self._found.append(
                ((dict(attributes).get("href") or "").strip(), self._pieces)
            )

    def handle_endtag(self, tag):
        if tag == "a":
            self._pieces = []
        self._pieces.append("")

    def handle_comment(self, _):
        self._pieces.append("")

    handle_decl = handle_comment

    def handle_data(self, data):
        if self._pieces and self.cdata_elem not in ("script", "style"):
            self._pieces[-1] += data


class Response:
    def __init__(self, row):
        self.key = (row["job_id"], row["attempt"], row["seq"])
        self.asked = row["url"].partition("#")[0].strip()
        self.kind = row["kind"]
        self.status = row["status"]
        self.body = row["body"] or b""
        self.url, content_type = (row["final_url"] or "").partition("#")[0], (
            row["content_type"] or ""
        ).lower()
        link = Link(self.url, "", content_type)
        preview = self.body.decode(errors="replace")[
            : 4000 * contains_any(content_type, ["text", "csv"])
        ]
        first_line = re.split("[\r\n]", preview)[0]
        checks = {
            "no_response": self.status is None,
            "http_error": self.status in range(400, 600),
            "csv": contains_any(preview, rules.CSV_MARKERS)
            or (
                first_line.count(",") > 4
                and contains_any(first_line, ["Ticker", "Weight"])
            ),
            "html": contains_any(preview[:3000].lower(), rules.HTML_MARKERS),
            "file": link.binary or link.file,
            "high_score": link.score >= 120,
        }
        precedence = (
            "http_error file csv page"
            if self.kind == "entry"
            else "csv html file high_score not_download"
        )
        self.reason = next(
            name
            for name in ["no_response", *precedence.split()]
            if checks.get(name, True)
        )
        self.is_download = self.reason in ("csv", "file", "high_score")

        disposition = row["content_disposition"] or ""
        disposition_filenames = [
            *map(unquote, re.findall(r"(?i)filename\*=UTF-8''([^;]+)", disposition)),
            *re.findall('(?i)filename="?([^";]+)', disposition),
        ]
        extension_by_type = {
            "pdf": ".pdf",
            "csv": ".csv",
            "sheet": ".xlsx",
            "excel": ".xlsx",
            "officedocument": ".xlsx",
        }
        self.extension = [
            *(suffix(name.strip()) or ".bin" for name in disposition_filenames),
            *(
                {suffix(unquote(urlsplit(self.url).path))}
                & set(rules.DOWNLOAD_EXTENSIONS)
            ),
            *[".csv"] * (link.portal_download or checks["csv"]),
            *(
                extension
                for keyword, extension in extension_by_type.items()
                if keyword in content_type
            ),
            ".bin",
        ][0]


def validate_content(content, extension):
    lines = [
        line
        for line in map(
            str.strip, re.split("[\r\n]", content.decode("utf-8-sig", "ignore"))
        )
        if line
    ]
    sample = "".join(lines[:5]).lower()
    is_text = extension in (".csv", ".txt")
    checks = {
        "too_small": len(content) < rules.MIN_BYTES_BY_EXTENSION.get(extension, 200),
        "html": is_text and contains_any(sample, ["<html", "<body"]),
        "json_error": is_text
        and (sample[:1] == "{" or '"cusip":' in sample.replace(" ", "")),
        "too_few_lines": is_text and len(lines) < 3,
        "ok": True,
    }
    return max(checks, key=checks.get)


def rank_links(candidates, limit):
    """Deduplicate ``(url, score, ...)`` tuples by URL and rank the top ``limit`` by score, ties in first-seen order."""
    urls = dict.fromkeys(url for url, *_ in candidates)
    best_per_url = [
        max((link for link in candidates if link[0] == url), key=lambda link: link[1])
        for url in urls
    ]
    return [
        (rank, *link)
        for rank, link in enumerate(
            sorted(best_per_url, key=lambda link: -link[1])[:limit], 1
        )
    ]
