"""Brute-force reference implementations, on lists of dicts, of the jobs SQL cannot express."""

import hashlib
import json
import re
from collections.abc import Callable, Iterable, Iterator
from html.parser import HTMLParser
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import PurePosixPath

from quayside.functions.sections import CV_MARKERS
from quayside.plans import corpus, crawl, scoring

fetch_order = itemgetter("fetched_at", "fetch_id")
card_order = itemgetter("fetched_at", "fetch_id", "card_pos")


def last_per_key(rows: Iterable[dict], key: Callable, order_by: Callable) -> dict:
    return {key(row): row for row in sorted(rows, key=order_by)}


def first_per_key(rows: Iterable[dict], key: Callable, order_by: Callable) -> dict:
    return {key(row): row for row in sorted(rows, key=order_by, reverse=True)}


class Node:
    def __init__(self, tag="", attributes=()):
        self.tag = tag
        self.attributes = dict(attributes)
        self.children = []

    def descendants(self) -> Iterator["Node | str"]:
        for child in self.children:
            yield child
            if isinstance(child, Node):
                yield from child.descendants()

    def elements(self, tag: str) -> list["Node"]:
        return [
            node
            for node in self.descendants()
            if isinstance(node, Node) and node.tag == tag
        ]

    def texts(self) -> list[str]:
        return [node for node in self.descendants() if isinstance(node, str)]

    def select(self, selectors: Iterable[str]) -> "Node | None":
        matches = (
            node
            for tag, css_class in (selector.split(".") for selector in selectors)
            for node in self.elements(tag)
            if css_class in (node.attributes.get("class") or "").split()
        )
        return next(matches, None)


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Node()]

    def handle_starttag(self, tag, attrs):
        self.path[-1].children.append(node := Node(tag, attrs))
        self.path.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            self.path[-1].children.append(data)


def tree(html: str | None) -> Node:
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[0]


def successful_pages(pages: list[dict], kind: str) -> list[dict]:
    return [
        page for page in pages if page["kind"] == kind and page["status_code"] == 200
    ]


def extract_cards(pages: list[dict]) -> Iterator[dict]:
    for page in successful_pages(pages, "search"):
        for position, item in enumerate(tree(page["html"]).elements("li")):
            anchor = item.select(crawl.LINK_SELECTORS) or Node()
            link = (anchor.attributes.get("href") or "").partition("?")[0]
            job_ids = re.findall("[0-9]+", link.partition("/view/")[2])
            job_ids += re.findall("currentJobId=([0-9]+)", link)
            nodes = {
                name: item.select(selectors)
                for name, selectors in crawl.TEXT_SELECTORS.items()
            }
            texts = {
                name: "".join(node.texts()).strip()
                for name, node in nodes.items()
                if node
            }
            if job_ids:
                card = {"card_pos": position, "job_id": job_ids[0], "link": link}
                yield page | card | crawl.CARD_DEFAULTS | texts


def extract_descriptions(pages: list[dict]) -> Iterator[dict]:
    for page in successful_pages(pages, "detail"):
        root = tree(page["html"])
        description_node = root.select(crawl.DESCRIPTION_SELECTORS) or root
        yield page | {"description": "\n".join(description_node.texts()).strip()}


def valid_search_pages(pages: list[dict]) -> list[dict]:
    search_pages = [
        page for page in pages if page["kind"] == "search" and page["term"] is not None
    ]
    latest_fetches = last_per_key(
        search_pages, itemgetter("run_id", "term", "page"), fetch_order
    )
    item_counts = {
        key: len(tree(page["html"]).elements("li"))
        for key, page in latest_fetches.items()
        if page["status_code"] == 200
    }
    return [
        page | {"n_li": item_counts[run_id, term, page_number]}
        for (run_id, term, page_number), page in latest_fetches.items()
        if page_number in range(3)
        and all(item_counts.get((run_id, term, n)) for n in range(page_number + 1))
    ]


def new_listings(pages: list[dict], store: list[dict]) -> list[dict]:
    join_key = itemgetter("run_id", "job_id")
    descriptions = first_per_key(
        filter(itemgetter("description"), extract_descriptions(pages)),
        join_key,
        fetch_order,
    )
    stored_ids = {row["job_id"] for row in store}
    candidates = [
        card
        | {
            "description": descriptions[join_key(card)]["description"],
            "status": "scraped",
        }
        for card in extract_cards(valid_search_pages(pages))
        if card["job_id"] not in stored_ids and join_key(card) in descriptions
    ]
    earliest_by_job = first_per_key(
        candidates, itemgetter("job_id"), lambda c: (c["run_id"], card_order(c))
    )
    return list(earliest_by_job.values())


def rule_score(row: dict) -> int:
    def contains_any(terms):
        return any(
            term in f"{row['title']} {row['description']}".lower() for term in terms
        )

    weight = sum(
        tech.weight for tech in scoring.TECHNOLOGIES if contains_any(tech.terms)
    )
    return sorted(
        [1, weight + (-3 if contains_any(scoring.SENIORITY_TERMS) else 2), 10]
    )[1]


def triage(pages: list[dict], store: list[dict]) -> Iterator[dict]:
    for row in store + new_listings(pages, store):
        scored = row["status"] == "scraped" and bool(row["description"])
        score = rule_score(row) if scored else row["match_score"]
        routed = (scored or row["status"] == "scored") and score is not None
        alerted = routed and score >= 8
        status = (
            "notified_console" if alerted else "skipped" if routed else row["status"]
        )
        yield row | {
            "match_score": score,
            "status": status,
            "scored": scored,
            "alerted": alerted,
        }


def decode(content: bytes) -> str:
    return re.sub("\r\n?", "\n", content.decode("utf-8", "ignore"))


def is_ignored(path: str) -> bool:
    ignore_patterns = (
        ".git/",
        "__pycache__",
        ".DS_Store",
        "env",
        ".idea",
        ".vscode",
        ".egg-info",
    )
    return any(pattern in f"{path}/" for pattern in ignore_patterns)


def scan_files(files: list[dict]) -> list[dict]:
    return [
        file | {"n_bytes": len(file["content"]), "text": decode(file["content"])}
        for file in files
        if not is_ignored(file["path"])
        and file["content"] is not None
        and len(file["content"]) <= corpus.MAX_BYTES
        and PurePosixPath(file["path"].split("/")[-1].lstrip(".")).suffix[1:].lower()
        in corpus.TEXT_EXTENSIONS
    ]


def build_bundles(files: list[dict]) -> Iterator[dict]:
    sorted_files = sorted(scan_files(files), key=itemgetter("corpus", "path"))
    for name, corpus_files in groupby(sorted_files, itemgetter("corpus")):
        formatted_files = [corpus.FILE_TEMPLATE.format(**file) for file in corpus_files]
        yield {
            "corpus": name,
            "n_files": len(formatted_files),
            "bundle": "".join(formatted_files),
        }


def rewrite_cv(document: str, summary: str, bullets: list[str]) -> str:
    output_lines, section = [], None
    for line, next_line in pairwise([*document.split("\n"), None]):
        marker = next(filter(line.startswith, CV_MARKERS), None)
        section = marker or section
        replacements = {
            CV_MARKERS.summary: [summary],
            CV_MARKERS.experience: [next_line, *map("* {}".format, bullets)],
        }
        if marker or section not in replacements:
            output_lines += [
                text
                for text in [line, *replacements.get(marker, [])]
                if text is not None
            ]
        elif output_lines[-1].strip() and not line.strip():
            output_lines += [""]
    return "\n".join(output_lines)


def parse_answers(replies: list[dict], task: str) -> Iterator[tuple[str, dict]]:
    """Yield the subject and parsed JSON object of each valid reply for ``task``, oldest first."""
    for row in sorted(replies, key=itemgetter("received_at", "reply_id")):
        try:
            text = json.loads(row["body"])
            for key in ("candidates", 0, "content", "parts", 0, "text"):
                text = text[key]
            answer = json.loads(
                re.sub("^```(json)?", "", text.strip()).removesuffix("```").strip()
            )
        except (ValueError, TypeError, LookupError, AttributeError):
            continue
        if (
            row["task"] == task
            and row["status_code"] == 200
            and isinstance(answer, dict)
        ):
            yield row["subject"], answer


def tailor_cvs(
    store: list[dict], replies: list[dict], files: list[dict]
) -> Iterator[dict]:
    master_files = [
        f for f in files if f["path"] == "master_cv.md" and f["content"] is not None
    ]
    master_cv = decode(
        max(master_files, key=itemgetter("modified_at", "file_id"))["content"]
    )
    model_content = {}
    for subject, answer in parse_answers(replies, "tailor"):
        keys = ("tailored_summary", "tailored_bullet_points", "outreach_message")
        match [answer.get(key) for key in keys]:
            case [str(), list(points), str()] as content if all(
                isinstance(p, str) for p in points
            ):
                model_content[subject] = content
    requests = last_per_key(
        [row for row in store if row["description"] is not None],
        lambda row: re.sub(r"\W", "_", row["company"].lower()),
        lambda row: (row["created_at"] is not None, row["created_at"], row["job_id"]),
    )
    for slug, row in requests.items():
        matched_terms = [
            term for term in scoring.VOCABULARY if term in row["description"].lower()
        ]
        stack = (
            ", ".join(map(str.capitalize, matched_terms[:3])).replace("Dbt", "dbt")
            or "Python, SQL, dbt"
        )
        fallback_content = (
            f"Skilled in {stack}.",
            [f"Built data flows with {stack}."],
            f"Hello {row['company']}, I work with {stack}.",
        )
        summary, bullets, message = model_content.get(row["job_id"], fallback_content)
        origin = "model" if row["job_id"] in model_content else "rules"
        cv = rewrite_cv(master_cv, summary, bullets)
        yield row | {"file_slug": slug, "origin": origin, "cv": cv, "message": message}


def build_workspaces(files: list[dict], replies: list[dict]) -> Iterator[dict]:
    reviews = dict(parse_answers(replies, "review"))
    for name in reviews.keys() & {file["corpus"] for file in scan_files(files)}:
        workspace_files = {
            file["path"]: ("source", file["content"])
            for file in files
            if file["corpus"] == name
            and file["content"] is not None
            and not is_ignored(file["path"])
        }
        optimized_files, readme = map(
            reviews[name].get, ["optimized_files", "readme_content"]
        )
        for path, text in (
            optimized_files.items() if isinstance(optimized_files, dict) else ()
        ):
            if (
                isinstance(text, str)
                and path[:1] not in ("", "/")
                and ".." not in path.split("/")
            ):
                workspace_files[path] = ("optimized", text.encode())
        workspace_files["README.md"] = (
            "readme",
            readme.encode() if isinstance(readme, str) else b"",
        )
        for path, (origin, content) in workspace_files.items():
            metadata = {
                "n_bytes": len(content),
                "sha256": hashlib.sha256(content).hexdigest(),
            }
            yield {"corpus": name, "path": path, "origin": origin, **metadata}
