"""Language-independent DOM node features for the content extraction model."""

import re
from collections import Counter
from itertools import accumulate

from purser.llm.dom import HEADING_TAGS, Node, Page

# Common keywords in HTML class names and ids, grouped by the role they suggest.
ROLE_WORDS = {
    "content": "article body content entry main post prose story text".split(),
    "menu": "breadcrumb menu nav navbar navigation pager pagination tags toolbar".split(),
    "header": "branding header logo masthead topbar".split(),
    "footer": "colophon contentinfo copyright foot footer imprint legal".split(),
    "sidebar": "aside complementary popular recommended related side sidebar teaser widget".split(),
    "notice": "alert banner consent cookie cookies gdpr hidden modal notice paywall popup".split(),
    "advert": "ad ads advert advertisement adverts promo promotion sponsor sponsored".split(),
    "form": "form login newsletter search signup subscribe".split(),
    "comments": "comment comments discussion feedback replies reply responses thread".split(),
    "sharing": "byline meta share sharing social".split(),
}

_WORD_TO_ROLE = {word: role for role, words in ROLE_WORDS.items() for word in words}
# Longer words are also recognised inside compounds such as "commentlist".
_LONG_ROLE_WORD_PATTERN = re.compile(
    "|".join(word for word in _WORD_TO_ROLE if len(word) > 5)
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifiers such as "has-sidebar" refer to another element, so they are ignored.
_MODIFIER_NAME_PATTERN = re.compile(r"\b(?:has|with|no)[-_]\S+")
# Semantic HTML tags that map to the same roles.
_TAG_TO_ROLE = {
    "article": "content",
    "main": "content",
    "menu": "menu",
    "nav": "menu",
    "header": "header",
    "footer": "footer",
    "aside": "sidebar",
    "dialog": "notice",
    "button": "form",
    "form": "form",
}
_CONTAINER_TAGS = frozenset([*_TAG_TO_ROLE, "center", "div", "html", "section"])
_MIN_LEAD_CHARS = 60


def roles(node: Node) -> set[str]:
    """Infer a node's roles from its tags, class names and ids."""
    inferred_roles = {_TAG_TO_ROLE[tag] for tag in node.tags if tag in _TAG_TO_ROLE}
    if node.names:
        names = _MODIFIER_NAME_PATTERN.sub("", node.names)
        words = [
            *map(str.lower, _NAME_WORD_PATTERN.findall(names)),
            *_LONG_ROLE_WORD_PATTERN.findall(names),
        ]
        inferred_roles.update(
            _WORD_TO_ROLE[word] for word in words if word in _WORD_TO_ROLE
        )
    return inferred_roles


def extract_node_features(page: Page) -> list[list[str]]:
    """Return the feature names for each node in the page."""
    outline = _PageOutline(page)
    return [outline.describe(index) for index in range(len(page.nodes))]


class _PageOutline:
    """Computes node features relative to three page landmarks.

    The landmarks are the headline, the lead (the first substantial paragraph after the headline)
    and the core (the first paragraph of the element whose child paragraphs contain the most prose).
    """

    def __init__(self, page: Page):
        self._title, self._nodes = page
        nodes = page.nodes
        self._roles = list(map(roles, nodes))
        self._headline = None
        self._marks = self._count_marks()
        self._headline = self._find_headline(page.title)
        self._marks = self._count_marks()
        self._core = self._find_core()
        self._lead = self._find_lead()
        self._article = self._find_article()
        self._prose_by_look = Counter()
        self._boxes_within = Counter()
        for node in nodes[1:]:
            self._prose_by_look[_get_style_signature(node)] += (
                node.chars - node.link_chars
            )
            self._boxes_within[node.parent] += not _CONTAINER_TAGS.isdisjoint(node.tags)
        prose_chars = [
            n.chars * (_is_prose(n) and not boilerplate_depth)
            for n, boilerplate_depth in zip(nodes, self._marks)
        ]
        self._prose_before = list(accumulate(prose_chars, initial=0))

    def describe(self, index: int) -> list[str]:
        node = self._nodes[index]
        boilerplate_roles = sorted(self._roles[index] - {"content"})
        link_density = 4 * node.link_chars // max(node.chars, 1)
        if index == 0:
            landmarks = (
                f"core {self._core is not None} headline {self._headline is not None}"
            )
            return [
                f"page {landmarks}",
                f"page {landmarks} marked {bool(boilerplate_roles)}",
            ]
        headline, lead, core, article = (
            self._relation(index, landmark)
            for landmark in (self._headline, self._lead, self._core, self._article)
        )
        containment = (
            f"{headline == 'holds'} {(core if lead == 'none' else lead) == 'holds'}"
        )
        if boilerplate_roles:
            position = f"{containment} article {article} lead {lead}"
            role_features = [f"{role} {containment}" for role in boilerplate_roles]
            structure = f"{containment} links {link_density} heading {not HEADING_TAGS.isdisjoint(node.tags)}"
            return [
                f"marked {containment}",
                f"marked {structure}",
                f"marked {position}",
                *role_features,
            ]
        if headline == lead == "holds":
            matches_title = self._nodes[self._headline].text in self._title
            start_feature = f"start titled {matches_title} core {core == 'holds'}"
            return [
                "start",
                start_feature,
                f"{start_feature} links {min(link_density, 1)} controls {node.controls > 0}",
            ]

        parent = self._nodes[node.parent]
        tag = node.tags[-1] if node.tags else "none"
        is_container = not _CONTAINER_TAGS.isdisjoint(node.tags)
        kind = ("box " if is_container else "part ") + (
            "text" if node.text else "branch"
        )
        same_style_share = (
            3 * self._prose_by_look[_get_style_signature(node)] // parent.chars
        )
        matches_core_style = (
            self._core is not None
            and _get_style_signature(node)[1:]
            == _get_style_signature(self._nodes[self._core])[1:]
        )
        first_child_tag = self._nodes[index + 1].tags[-1:] if not node.text else []
        preceding_chars = self._prose_before[index]
        return [
            f"{kind} {containment} after {min(preceding_chars.bit_length() // 2, 5)} headline {headline != 'none'}",
            f"{kind} {containment} boxes {min(self._boxes_within[index], 3)}",
            f"{kind} {tag}",
            f"{kind} {tag} {containment} core {core}",
            f"{kind} {tag} headline {headline}",
            f"{kind} {containment} links {link_density}",
            f"{kind} {containment} length {min(node.chars.bit_length() // 2, 5)}",
            f"{kind} {containment} text length {min((node.chars // node.texts).bit_length(), 8)}",
            f"{kind} {containment} controls {node.controls > 0}",
            f"{kind} {containment} content {'content' in self._roles[index]} named {bool(node.names)}",
            f"{kind} {containment} opens with {first_child_tag}",
            f"{kind} headline {headline} lead {lead}",
            f"{kind} core {core} lead {lead}",
            f"{kind} article {article}",
            f"{kind} alike {same_style_share}",
            f"{kind} like core {matches_core_style} {core}",
            f"article {article}",
            f"{containment} links {link_density}",
            f"{containment} core {core}",
            f"within marked {self._marks[index] > 0}",
        ]

    def _count_marks(self) -> list[int]:
        """Count the boilerplate elements among each node and its ancestors.

        The root and elements containing the headline are excluded.
        """
        boilerplate_depths = [0] * len(self._nodes)
        for index, node in enumerate(self._nodes[1:], start=1):
            has_boilerplate_role = bool(self._roles[index] - {"content"})
            is_boilerplate = has_boilerplate_role and not self._holds(
                index, self._headline
            )
            boilerplate_depths[index] = boilerplate_depths[node.parent] + is_boilerplate
        return boilerplate_depths

    def _find_headline(self, title: str) -> int | None:
        candidates = []
        for index, node in enumerate(self._nodes):
            if node.text and not HEADING_TAGS.isdisjoint(node.tags):
                title_match_chars = (
                    node.chars
                    if node.text in title and 3 * node.chars > len(title)
                    else 0
                )
                is_link = 2 * node.link_chars > node.chars
                if (title_match_chars or "h1" in node.tags) and not (
                    is_link and self._marks[index]
                ):
                    candidates.append(
                        (
                            is_link,
                            not title_match_chars,
                            self._marks[index],
                            -title_match_chars,
                            index,
                        )
                    )
        return min(candidates)[-1] if candidates else None

    def _find_core(self) -> int | None:
        """Return the index of the first paragraph in the style group with the most weighted prose.

        Prose is weighted up after the headline and in content containers, and down in boilerplate.
        """
        scores = Counter()
        first_index_by_style = {}
        content_end = 0
        for index, node in enumerate(self._nodes):
            if "content" in self._roles[index]:
                content_end = max(content_end, node.end)
            if _is_prose(node):
                boost = (index > (self._headline or 0)) + 2 * (index < content_end)
                scores[_get_style_signature(node)] += node.chars * 10.0 ** (
                    boost - 6 * self._marks[index]
                )
                first_index_by_style.setdefault(_get_style_signature(node), index)
        return first_index_by_style[max(scores, key=scores.get)] if scores else None

    def _find_lead(self) -> int | None:
        if self._headline is None or self._core is None:
            return None
        prose_chars = 0
        for index, node in enumerate(
            self._nodes[self._headline + 1 :], self._headline + 1
        ):
            if _is_prose(node) and self._marks[index] <= self._marks[self._core]:
                prose_chars += node.chars
                if prose_chars >= _MIN_LEAD_CHARS or (
                    node.tags == ["p"] and not node.names
                ):
                    return index
        return None

    def _find_article(self) -> int | None:
        """Find the innermost content container enclosing the headline and start of the prose."""
        landmarks = [
            n for n in (self._headline, self._lead or self._core) if n is not None
        ]
        for index in reversed(range(len(self._nodes))):
            if "content" in self._roles[index] and all(
                self._holds(index, n) for n in landmarks
            ):
                return index
        return None

    def _holds(self, index: int, landmark: int | None) -> bool:
        return landmark is not None and index <= landmark < self._nodes[index].end

    def _relation(self, index: int, landmark: int | None) -> str:
        """Classify a node relative to a landmark: ancestor, descendant, sibling or more distant."""
        if landmark is None:
            return "none"
        if self._holds(index, landmark):
            return "holds"
        if self._holds(landmark, index):
            return "inside"
        parent = self._nodes[index].parent
        landmark_parent = self._nodes[landmark].parent
        if not self._holds(parent, landmark):
            return "apart"
        distance = {
            self._nodes[landmark_parent].parent: "near",
            landmark_parent: "beside",
        }.get(parent, "far")
        return f"{distance} {'before' if index < landmark else 'after'}"


def _is_prose(node: Node) -> bool:
    return (
        bool(node.text)
        and HEADING_TAGS.isdisjoint(node.tags)
        and node.chars > 2 * node.link_chars
    )


def _get_style_signature(node: Node) -> tuple:
    """Return a grouping key of parent, names and tags, shared by paragraphs of one article body."""
    return node.parent, node.names, *node.tags
