"""Extract the main text of web pages by scoring their DOM elements.

Boilerplate is removed first. Each remaining paragraph is scored by length and comma count, and the
score is propagated to its ancestors, which are penalized by link density. The highest-scoring
container is selected, along with any siblings that appear to belong to the same article.
"""

import re
from collections import Counter
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tallyhouse.llm.corpus import configure_session
from tallyhouse.llm.html_tree import HEADING_TAGS, PARAGRAPH_TAGS, Element, Page

# Tags, ARIA roles, and class/id tokens that indicate boilerplate.
PAGE_LAYOUT_TAGS = frozenset("aside footer header nav".split())
BOILERPLATE_TAGS = PAGE_LAYOUT_TAGS | set(
    "audio button canvas dialog form label menu object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search "
    "toolbar".split()
)
ASIDE_NAMES = frozenset(
    "comment commentlist comments recommended related replies reply".split()
)
BOILERPLATE_NAMES = ASIDE_NAMES | set(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "consent cookie cookies copyright disclaimer footer gdpr header login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)

# Class/id tokens that indicate article content.
STORY_NAMES = frozenset("article entry post story".split())
ARTICLE_NAMES = STORY_NAMES | set("body content main text".split())

# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element itself.
MODIFIER_NAMES = frozenset("category has no tag with without".split())

NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
COMMAS = ",،、，"
SENTENCE_ENDS = tuple(".!?。")

# Fraction of a paragraph's score propagated to its container and to each successive ancestor.
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9)
SHORT_PARAGRAPH_CHARS = 25
LONG_PARAGRAPH_CHARS = 80
ARTICLE_TAG_BONUS = 25
ARTICLE_NAME_FACTOR = 2
SIBLING_SCORE_RATIO = 0.2
PROSE_LINK_DENSITY = 0.25
MENU_LINK_DENSITY = 2 / 3
MENU_TAGS = frozenset("div dl ol section table ul".split())
INSET_TAGS = frozenset("blockquote dl figure header ol pre table ul".split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column by applying ``main_text`` to each page's full ``html``.

    Null, empty or boilerplate-only HTML yields an empty string. Rows are processed independently,
    without a shuffle, so ids and duplicate rows have no effect. An existing ``text`` column is
    overwritten; other columns pass through.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html or "") for html in batch.to_pylist()], pa.string()
        )

    configure_session(pages.sparkSession)
    return pages.withColumn(
        "text", arrow_udf(extract_batch, "string")(make_valid_utf8("html"))
    )


def main_text(html: str) -> str:
    """Return the article's whitespace-normalized blocks in order, separated by blank lines."""
    page = Page(html)
    blocks = _extract_blocks(page, _find_boilerplate(page))
    if not blocks:
        return ""
    scores = _Scores(page, blocks)
    roots = scores.with_siblings(scores.best_container())
    selected = set()
    for element in page.elements:
        if (element in roots or element.parent in selected) and not scores.is_menu(
            element
        ):
            selected.add(element)
    return "\n\n".join(block.text for block in blocks if block.owner in selected)


@dataclass(frozen=True)
class _Block:
    owner: Element
    text: str
    link_chars: int

    def points(self) -> float:
        comma_count = sum(map(self.text.count, COMMAS))
        base_score = 1 + comma_count + min(len(self.text) / 100, 3)
        return base_score * min(len(self.text) / SHORT_PARAGRAPH_CHARS, 1)


def _get_name_tokens(element: Element) -> set[str]:
    """Return the tokens in an element's ``class``, ``id`` and ``itemprop`` attributes.

    Code elements are skipped because their classes are only for syntax highlighting. Heading ids
    are skipped because they only repeat the heading text.
    """
    if element.in_code or not element.attributes:
        return set()
    attr_names = (
        ("class", "itemprop")
        if element.block.tag in HEADING_TAGS
        else ("class", "itemprop", "id")
    )
    tokens = set()
    for name in " ".join(
        element.attributes.get(attr, "") for attr in attr_names
    ).split():
        parts = [part.lower() for part in NAME_TOKEN_PATTERN.findall(name)]
        if MODIFIER_NAMES.isdisjoint(parts):
            tokens.update(parts)
    return tokens


def _is_article(element: Element) -> bool:
    return (
        element.tag in ("article", "main") or element.attributes.get("role") == "main"
    )


def _is_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    return element.tag in BOILERPLATE_TAGS or (
        bool(attributes)
        and (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or attributes.get("role") in BOILERPLATE_ROLES
            or HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
            or not BOILERPLATE_NAMES.isdisjoint(_get_name_tokens(element))
        )
    )


def _find_article_wrappers(page: Page) -> set[Element]:
    """Return the elements that wrap the article, even if they look like boilerplate.

    Some sites wrap the whole page in a form, or name the wrapper after its sidebar. An element
    qualifies if it contains the main element, or a headline or article plus most of the text.
    """
    char_counts = Counter()
    main_wrappers = set()
    article_ancestors = set()
    candidates = []
    for element, text in filter(None, page.runs):
        char_counts[element] += 0 if element.in_link else len(text.strip())
    for element in reversed(page.elements):
        char_counts[element.parent] += char_counts[element]
        if element.tag == "main" or element in main_wrappers:
            main_wrappers.update((element, element.parent))
        if element.tag in ("article", "h1") or element in article_ancestors:
            if ASIDE_NAMES.isdisjoint(_get_name_tokens(element)):
                article_ancestors.add(element.parent)
                candidates.append(element)
    large_wrappers = (
        element
        for element in candidates
        if 2 * char_counts[element] > char_counts[None]
    )
    return main_wrappers | {
        element for element in large_wrappers if element.tag not in PAGE_LAYOUT_TAGS
    }


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements to prune. Within an article's own header, only headings are retained."""
    wrappers = _find_article_wrappers(page)
    in_article = set()
    boilerplate = set()
    in_header = set()
    for element in page.elements:
        if (
            element.parent in in_article
            or _is_article(element)
            or _get_name_tokens(element) & STORY_NAMES
        ):
            in_article.add(element)
        if element.parent in boilerplate:
            boilerplate.add(element)
        elif _is_boilerplate(element) and element not in wrappers:
            is_header = "header" in {element.tag, *_get_name_tokens(element)}
            (in_header if is_header and element in in_article else boilerplate).add(
                element
            )
        elif element.parent in in_header:
            in_header.add(element)
    return boilerplate | {
        element for element in in_header if element.block.tag not in HEADING_TAGS
    }


def _extract_blocks(page: Page, boilerplate: set[Element]) -> list[_Block]:
    blocks = []
    for is_text, group in groupby(page.runs, bool):
        runs = [run for run in group if is_text and run[0] not in boilerplate]
        if text := " ".join("".join(text for _, text in runs).split()):
            link_words = " ".join(
                text for element, text in runs if element.in_link
            ).split()
            blocks.append(
                _Block(
                    runs[0][0].block, text, min(len(" ".join(link_words)), len(text))
                )
            )
    return blocks


class _Scores:
    """Content scores, text lengths and link text lengths for each element's subtree."""

    def __init__(self, page: Page, blocks: list[_Block]) -> None:
        self._page = page
        self._points = Counter()
        self._chars = Counter()
        self._link_chars = Counter()
        self._sentences = {
            block.owner for block in blocks if block.text.endswith(SENTENCE_ENDS)
        }
        for block in blocks:
            self._chars[block.owner] += len(block.text)
            self._link_chars[block.owner] += block.link_chars
            ancestor = (
                block.owner.parent if block.owner.tag in PARAGRAPH_TAGS else block.owner
            )
            block_score = block.points()
            for weight in ANCESTOR_SCORE_WEIGHTS:
                if ancestor is not None:
                    self._points[ancestor] += weight * block_score
                    ancestor = ancestor.parent
        for element in reversed(page.elements[1:]):
            self._chars[element.parent] += self._chars[element]
            self._link_chars[element.parent] += self._link_chars[element]

    def _link_density(self, element: Element) -> float:
        return self._link_chars[element] / max(self._chars[element], 1)

    def _earned(self, element: Element) -> float:
        return self._points[element] * (1 - self._link_density(element))

    def _score(self, element: Element) -> float:
        factor = ARTICLE_NAME_FACTOR if _get_name_tokens(element) & ARTICLE_NAMES else 1
        boosted_score = (
            factor * self._points[element] + _is_article(element) * ARTICLE_TAG_BONUS
        )
        return boosted_score * (1 - self._link_density(element))

    def is_menu(self, element: Element) -> bool:
        """Return whether the element is a container whose text is mostly links."""
        return (
            element.tag in MENU_TAGS and self._link_density(element) > MENU_LINK_DENSITY
        )

    def best_container(self) -> Element:
        """Expand the top-scoring element to its enclosing article, or to wrappers adding no text."""
        best = ancestor = max(self._points, key=self._score)
        while ancestor is not None and ancestor.tag != "article":
            if self._chars[ancestor] == self._chars[best] and not _is_article(best):
                best = ancestor
            ancestor = ancestor.parent
        return ancestor or best

    def with_siblings(self, best: Element) -> set[Element]:
        """Return ``best`` plus any siblings that score highly, are prose or are headings."""
        min_score = max(SIBLING_SCORE_RATIO * self._score(best), 1)

        def should_include(sibling: Element) -> bool:
            if self._link_density(sibling) >= PROSE_LINK_DENSITY:
                return False
            if _is_article(best):
                return sibling.tag == best.tag and self._earned(sibling) >= min_score
            if sibling.tag == "p":
                return (
                    sibling in self._sentences
                    or self._chars[sibling] > LONG_PARAGRAPH_CHARS
                )
            is_section = best.tag == "section" or not ARTICLE_NAMES.isdisjoint(
                _get_name_tokens(best)
            )
            is_similar = is_section and (sibling.tag, _get_name_tokens(sibling)) == (
                best.tag,
                _get_name_tokens(best),
            )
            return (
                is_similar
                or sibling.tag in HEADING_TAGS | INSET_TAGS
                or self._earned(sibling) >= min_score
            )

        siblings = (
            element for element in self._page.elements if element.parent is best.parent
        )
        return {best, *filter(should_include, siblings)}
