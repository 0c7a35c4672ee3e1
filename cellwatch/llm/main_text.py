"""The main text of web pages, by merging the pages of each site into a style tree.

A branch of a page is named by its block elements and their classes. Over all
pages of a host, the contents seen at a branch tell how much it matters: menus,
notices and footers repeat, articles don't. The text that stands directly in a
branch and all that is below the branch are judged apart, and removed if their
contents have little entropy. Branches that their element or class declares to be
something other than the article are removed too.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.storage import sent_if_small, stored
from cellwatch.llm.url_cascade import url_parts

# A branch that ends in a heading within an article or main element.
ARTICLE_HEADING = re.compile(r">(article|main)\b.*>h[1-6][^>]*$")
# Evidence needed before a branch is judged by its entropy: pages of the host that have it.
MIN_PAGES = 10
# Entropy of a branch's contents as a share of the most possible; below this it is removed.
MIN_IMPORTANCE = 0.3

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end an open element of the same kind, or an open paragraph.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
OTHER_ELEMENTS = frozenset("nav footer aside form button select dialog menu head iframe object svg canvas audio video".split())
OTHER_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "login menu modal nav navbar navigation newsletter notice popup promo related share sidebar social sponsor sponsored subscribe".split()
)
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|title|textarea)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|</?[a-z!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")
# Where the name of a branch passes on from one above it.
BELOW = re.compile(r"(?<=.)>", re.DOTALL)


def _label(name: str, rest: str, in_article: bool) -> tuple[str, bool]:
    """A branch's name for an element, and whether the element is declared not to be main text."""
    found = " ".join(m[2] or m[3] or m[4] or "" for m in NAMES.finditer(rest)).lower() if "=" in rest else ""
    other = name in OTHER_ELEMENTS or (name == "header" and not in_article)
    other = other or (name not in ("html", "body", "article", "main") and not OTHER_NAMES.isdisjoint(WORD.findall(found)))
    return (f"{name}.{'.'.join(found.split())}" if found else name), other


def branches(page: str | None) -> Iterator[tuple[str, bool, str]]:
    """The texts of a page in order: branch, whether it may be main text, and text.

    An empty text marks the edge of a block. Comments, scripts, styles and titles
    are left out; unclosed elements end where the next one of their kind starts.
    """
    page = page or ""
    stack: list[tuple[str, str, bool]] = []  # element, branch, declared to be something else
    done = 0
    for m in MARKUP.finditer(page):
        if m.start() > done:
            yield *((stack[-1][1], not stack[-1][2]) if stack else ("", True)), html.unescape(page[done : m.start()])
        done = m.end()
        name = (m["name"] or "").lower()
        if not name or (name in INLINE and name != "br" and (m["end"] or not NAMES.search(m["rest"] or ""))):
            if name not in INLINE or not m["end"] or all(e != name for e, _, _ in stack):
                continue
        edge = name not in INLINE
        if edge:
            yield "", True, ""
        if name in VOID:
            continue
        ends = {name} if m["end"] else CLOSES.get(name, set()) | ({"p"} if edge else set())
        at = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] in ends), None)
        if at is not None:
            del stack[at:]
        if not m["end"]:
            above, other = (stack[-1][1], stack[-1][2]) if stack else ("", False)
            label, own = _label(name, m["rest"], any(e in ("article", "main") for e, _, _ in stack))
            stack.append((name, f"{above}>{label}", other or own))
    if done < len(page):
        yield *((stack[-1][1], not stack[-1][2]) if stack else ("", True)), html.unescape(page[done:])


def main_text(page: str | None, unimportant: Iterable[str] = ()) -> str:
    """The main text of a page; white space becomes one space, and so does the edge of a block.

    ``unimportant`` names branches whose own text is removed; with a ``>`` at its
    end, a name stands for all that is below the branch. If the page has an article
    or main element, what lies outside is not main text.
    """
    removed = frozenset(unimportant)
    below = tuple(r for r in removed if r.endswith(">"))
    # All articles of a site may share a heading; it is judged with what surrounds it.
    alone = lambda b: b in removed and not ARTICLE_HEADING.search(b)
    held = [(b, t) for b, wanted, t in branches(page) if wanted and not (t and (alone(b) or b.startswith(below)))]
    inside = [(b, t) for b, t in held if not t or ">article" in b or ">main" in b]
    if any(t.strip() for _, t in inside):
        held = inside
    return " ".join("".join(t or " " for _, t in held).split())


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """What repeats in each host's style tree: columns host and removed (a list, as :func:`main_text` takes it).

    The entropy of a branch's contents over the pages that have it, as a share of
    the entropy of all-different contents, is its importance. What is below a branch
    stays if any page has contents there that no other page has. Pages of a host
    with the same texts in the same branches count once: a copied page is no menu.
    """

    def contents(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            hosts, copies, names, texts = [], [], [], []
            for host, page in zip(batch["host"].to_pylist(), batch["html"], strict=True):
                by_branch: dict[str, list[str]] = {}
                for branch, wanted, text in branches(page.as_py()):
                    if wanted and text.strip():
                        for place in (branch, *(branch[: m.end()] for m in BELOW.finditer(branch))):
                            by_branch.setdefault(place, []).append(text.strip())
                found = [hash_text(" ".join(t)) for t in by_branch.values()]
                hosts += [host] * len(by_branch)
                copies += [hash_text(repr([*zip(by_branch, found, strict=True)]))] * len(by_branch)
                names += by_branch
                texts += found
            columns = [pa.array(hosts, pa.string()), pa.array(copies, pa.int64()), pa.array(names, pa.string()), pa.array(texts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["host", "page", "branch", "content"])

    seen = pages.select("host", "html").mapInArrow(contents, "host string, page long, branch string, content long").distinct()
    counted = seen.groupBy("host", "branch", "content").agg(F.count("*").alias("c"))
    summed = counted.groupBy("host", "branch").agg(F.sum("c").alias("n"), F.sum(F.col("c") * F.log("c")).alias("clogc"), F.min("c").alias("rarest"))
    importance = 1 - F.col("clogc") / (F.col("n") * F.log("n"))
    low = summed.where((F.col("n") >= MIN_PAGES) & (importance < MIN_IMPORTANCE))
    low = low.where(~F.endswith("branch", F.lit(">")) | (F.col("rarest") > 1))
    return low.groupBy("host").agg(F.sort_array(F.collect_set("branch")).alias("removed"))


def hash_text(text: str) -> int:
    """A 64-bit hash that is the same in every process."""
    from hashlib import blake2b

    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text (empty if there is none) and n_chars.

    Hosts come from the URL; pages without one share a style tree. A null html has
    an empty text. Other columns are ignored.
    """
    rows = pages.select("page_id", "url", "html", url_parts(F.col("url"))[0].alias("host"))
    removed = sent_if_small(stored(unimportant_branches(rows), "style-trees"), 200_000)

    @F.arrow_udf("string")
    def extract(htmls: pa.Array, branches_removed: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py(), r.as_py() or ()) for h, r in zip(htmls, branches_removed, strict=True)], pa.string())

    text = rows.join(removed, "host", "left").select("page_id", "url", extract("html", "removed").alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))
