"""Extract decision tree features for each text block of a page.

The first features are the word count and link density of the block and its neighbours. The rest locate it relative to
the *core*, the element whose own blocks contain the most unlinked words. Element names and tags are only soft signals:
they weight those word counts, hints on the core or its ancestors are overridden, and other hints are ordinary features.
"""

from collections import Counter
from typing import NamedTuple

from eventsluice.llm.html_blocks import Block, Element, BoilerplateHint, Page

# Wrapper tags whose text is attributed to the parent element.
_PASS_THROUGH_TAGS = frozenset("ul ol dl blockquote figure".split())
_PARAGRAPHS = frozenset("p pre blockquote".split())
_LIST_ITEMS = frozenset("li dd dt".split())
_ROOT_TAGS = ("", "body")
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
# Word weights for scoring core candidates: per boilerplate hint, for a title, and for an article marker.
_HINT_WEIGHTS = (1, 0.6, 0.1, 0.05)
_TITLE_WEIGHT = 4
_ARTICLE_WEIGHT = 2
# Word count bonus for a title or article marker, so that a very short article can still be the core.
_CLAIM_WORDS = 10
_SHORT_LINE = 4


class BlockFeatures(NamedTuple):
    words: int
    link_density: float
    previous_words: int
    previous_link_density: float
    next_words: int
    next_link_density: float
    group_words: int
    """The group is the smallest element containing this block and at least one other."""
    group_link_density: float
    group_short_lines: float
    """Fraction of the group's blocks that are short standalone text, such as comment authors and dates."""
    group_blocks: int
    section_words: int
    """The section is the largest element containing the block but not the core."""
    section_link_density: float
    section_short_lines: float
    section_blocks: int
    core_words: int
    heading_level: int
    is_paragraph: bool
    is_list_item: bool
    is_cell: bool
    section_has_heading: bool
    hint: int
    overruled_hint: int
    steps_up: int
    """Distance from the core up to the lowest common ancestor of the core and the block."""
    steps_down: int
    is_on_page_level: bool
    """Whether that common ancestor is the whole page."""
    is_with_title: bool
    """Whether that common ancestor is within the element that owns the core's title or is marked as the article."""
    follows_core: bool
    core_claims: int


def extract_text_blocks(html: str) -> tuple[list[str], list[BlockFeatures]]:
    """Return the texts and features of a page's blocks in document order."""
    page = Page(html)
    layout = _PageLayout(page)
    block_stats = [
        (0, 0.0),
        *((block.words, block.linked_words / block.words) for block in page.blocks),
        (0, 0.0),
    ]
    features = [
        BlockFeatures(
            *block_stats[index + 1],
            *block_stats[index],
            *block_stats[index + 2],
            *layout.place(block),
        )
        for index, block in enumerate(page.blocks)
    ]
    return [block.text for block in page.blocks], features


class _Totals:
    __slots__ = ("words", "linked_words", "blocks", "short_lines", "headings")

    def __init__(self):
        self.words = self.linked_words = self.blocks = self.short_lines = (
            self.headings
        ) = 0

    def add_block(self, block: Block, has_sibling_paragraphs: bool) -> None:
        tag = block.element.tag
        self.words += block.words
        self.linked_words += block.linked_words
        self.blocks += 1
        self.headings += tag in _HEADING_LEVELS
        is_standalone = has_sibling_paragraphs or not (
            tag in _HEADING_LEVELS or tag in _LIST_ITEMS or tag in _PARAGRAPHS
        )
        self.short_lines += is_standalone and block.words <= _SHORT_LINE

    def figures(self) -> tuple[int, float, float, int]:
        short_line_ratio = self.short_lines / self.blocks if self.blocks > 1 else 0
        return self.words, self.linked_words / self.words, short_line_ratio, self.blocks

    def add(self, other: "_Totals") -> None:
        for name in self.__slots__:
            setattr(self, name, getattr(self, name) + getattr(other, name))


class _ElementContext(NamedTuple):
    shared: Element
    steps_up: int
    section: Element | None = None
    steps_down: int = 0
    hint: BoilerplateHint = BoilerplateHint.NONE


class _PageLayout:
    def __init__(self, page: Page):
        root, *descendants = page.elements
        self._totals = {element: _Totals() for element in page.elements}
        paragraph_parents = {
            element.parent for element in descendants if element.tag in _PARAGRAPHS
        }
        for block in page.blocks:
            self._totals[block.element].add_block(
                block, block.element in paragraph_parents
            )
        for element in reversed(descendants):
            self._totals[element.parent].add(self._totals[element])
        self._hints = {root: BoilerplateHint.NONE}
        self._articles = {root: None}
        self._groups = {root: root}
        for element in descendants:
            self._groups[element] = (
                element
                if self._totals[element].blocks > 1
                else self._groups[element.parent]
            )
            self._hints[element] = max(element.hint, self._hints[element.parent])
            self._articles[element] = (
                element if element.is_article else self._articles[element.parent]
            )
        self._titled = self._titled_elements(page)
        self._core = self._find_core(page)
        self._places, element = {}, self._core
        while element:
            self._places[element], element = (
                _ElementContext(element, len(self._places)),
                element.parent,
            )
        for element in (
            element for element in descendants if element not in self._places
        ):
            common_ancestor, steps_up, section, steps_down, hint = self._places[
                element.parent
            ]
            steps_down += element.tag not in _PASS_THROUGH_TAGS
            self._places[element] = _ElementContext(
                common_ancestor,
                steps_up,
                section or element,
                steps_down,
                max(hint, element.hint),
            )
        self._claims = [
            ancestor
            for ancestor in (self._titled[self._core], self._articles[self._core])
            if ancestor
        ]
        self._steps_to_title = max(
            (self._places[ancestor].steps_up for ancestor in self._claims), default=0
        )
        # One or two paragraphs without a title are not enough evidence to override a boilerplate hint.
        n_core_paragraphs = sum(
            _find_container(block) is self._core and block.element.tag in _PARAGRAPHS
            for block in page.blocks
        )
        self._standing_hint = (
            BoilerplateHint.NONE
            if self._claims or n_core_paragraphs > 2
            else self._hints[self._core]
        )
        self._has_reached_core = False
        self._has_several_blocks = len(page.blocks) > 1

    def place(self, block: Block) -> tuple:
        """Return a block's layout features (``group_words`` onward). Must be called in document order."""
        context = self._places[block.element]
        tag = block.element.tag
        section_totals = self._totals[context.section or block.element]
        self._has_reached_core |= not context.steps_up
        return (
            *self._totals[self._groups[block.element]].figures(),
            *section_totals.figures(),
            self._totals[self._core].words,
            _HEADING_LEVELS.get(tag, 0),
            tag in _PARAGRAPHS,
            tag in _LIST_ITEMS,
            tag in ("td", "th"),
            section_totals.headings > 0,
            max(context.hint, self._standing_hint),
            self._hints[self._core],
            context.steps_up,
            context.steps_down,
            context.shared.tag in _ROOT_TAGS and self._has_several_blocks,
            context.steps_up <= self._steps_to_title,
            self._has_reached_core and context.steps_up > 0,
            len(self._claims),
        )

    def _titled_elements(self, page: Page) -> dict[Element, Element | None]:
        """Map each element to the nearest enclosing element that owns a title, if any.

        A title is an ``h1``, or a heading that is the first block of an article. Its owner is the nearest ancestor
        that also contains other text and is not just an article header.
        """
        owners, seen_articles = set(), {None}
        for block in page.blocks:
            heading = block.element
            article = self._articles[block.element]
            opens_article = (
                heading.tag in _HEADING_LEVELS and article not in seen_articles
            )
            seen_articles.add(article)
            is_aside = article and self._hints[heading] > max(
                self._hints[article], BoilerplateHint.DOUBTFUL_NAME
            )
            if (heading.tag == "h1" or opens_article) and not is_aside:
                owner = heading.parent
                while (
                    owner.parent
                    and owner is not article
                    and self._is_title_wrapper(owner, block)
                ):
                    owner = owner.parent
                owners.add(owner)
        owner_by_element = {}
        for element in page.elements:
            parent_owner = owner_by_element.get(element.parent)
            inherited_owner = (
                parent_owner
                if parent_owner and parent_owner.tag not in _ROOT_TAGS
                else None
            )
            owner_by_element[element] = (
                element if element in owners else inherited_owner
            )
        return owner_by_element

    def _is_title_wrapper(self, element: Element, title: Block) -> bool:
        is_article_header = (
            element.hint == BoilerplateHint.DOUBTFUL_NAME and self._articles[element]
        )
        return bool(is_article_header) or self._totals[element].words == title.words

    def _find_core(self, page: Page) -> Element:
        direct_weights = Counter()
        child_weights = Counter()
        for block in page.blocks:
            container = _find_container(block)
            weight = (block.words - block.linked_words) * _HINT_WEIGHTS[
                self._hints[block.element]
            ]
            direct_weights[container] += weight
            if container.parent and container.parent.tag not in _ROOT_TAGS:
                child_weights[container.parent] += weight

        def score(element: Element) -> float:
            has_title = self._titled[element] is element
            totals = self._totals[element]
            if not totals.words:
                return 0
            n_content_signals = (
                has_title and element.tag not in _ROOT_TAGS
            ) + element.is_article
            weighted_words = (
                direct_weights[element]
                + _CLAIM_WORDS * n_content_signals * _HINT_WEIGHTS[self._hints[element]]
            )
            weighted_words = (
                weighted_words * _TITLE_WEIGHT**has_title + child_weights[element] / 2
            )
            prose_factor = (1 - totals.linked_words / totals.words) * (
                1 - totals.short_lines / (totals.blocks + 1)
            )
            return (
                weighted_words
                * prose_factor
                * _ARTICLE_WEIGHT ** bool(self._articles[element])
            )

        core = max(page.elements, key=score)
        # Prefer the parent that owns the title, even if one of its sections contains most of the text.
        return (
            core.parent if core.parent and self._titled[core] is core.parent else core
        )


def _find_container(block: Block) -> Element:
    """Return the element that a block's text is attributed to."""
    container = (
        block.element
        if block.element.is_article
        else block.element.parent or block.element
    )
    return container.parent if container.tag in _PASS_THROUGH_TAGS else container
