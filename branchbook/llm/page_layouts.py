"""Made-up page layouts with marked main text, to fit the extraction model on.

The layouts combine what web pages commonly have: menus, headers, sidebars,
adverts, notices, forms, share buttons, related links, reader comments and
footers, with or without telling element names and class words, around and inside
an article.  ``data-main`` marks what belongs to the article and what does not.
The texts are filler; only their lengths and marks count.
"""

from __future__ import annotations

import random

from branchbook.llm.page_tree import HINTS

(COMMENTS, MENU, ADVERT, NOTICE, FORM, SHARE, RELATED, SIDE, FOOT, HEAD, BODY, BYLINE) = range(12)


class Layout:
    """One random page."""

    def __init__(self, seed: int):
        self.draw = random.Random(seed)
        self.telling = self.draw.random()  # how often elements bear telling class words

    def text(self, least: int, most: int, marks: float = 0.1) -> str:
        count = self.draw.randint(least, most)
        words = ["word"[: self.draw.randint(1, 4)] + "abcdef"[: self.draw.randint(0, 6)] for _ in range(count)]
        return " ".join(w + ("." if self.draw.random() < marks else "") for w in words) + ("." if marks and count > 6 else "")

    def element(self, names: str, hint: int | None, inner: str, main: int | None = None) -> str:
        name = self.draw.choice(names.split())
        shown = ""
        if hint is not None and self.draw.random() < self.telling:
            words = [self.draw.choice(sorted(HINTS[hint])), "box", "x1", "wrap"][: self.draw.randint(1, 3)]
            self.draw.shuffle(words)
            shown = f' {self.draw.choice(["class", "class", "id"])}="{self.draw.choice("- _").join(words)}"'
        return f"<{name}{shown}{'' if main is None else f' data-main={chr(34)}{main}{chr(34)}'}>{inner}</{name}>"

    def links(self, least: int = 3, most: int = 14) -> str:
        items = [f"<a href='#'>{self.text(1, 4, 0)}</a>" for _ in range(self.draw.randint(least, most))]
        if self.draw.random() < 0.7:
            return "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>"
        return " | ".join(items)

    def intruder(self) -> str:
        """Something that is not article text, wherever it stands."""
        kind = self.draw.choice([ADVERT, ADVERT, NOTICE, FORM, SHARE, RELATED, SIDE, MENU])
        if kind == FORM:
            return self.element("form form div", FORM, f"<p>{self.text(2, 14)}</p><input><button>{self.text(1, 2, 0)}</button>", 0)
        if kind in (ADVERT, NOTICE):
            inner = self.text(3, 40)
            return self.element("div div aside section p", kind, inner if self.draw.random() < 0.6 else f"<p>{inner}</p>", 0)
        if kind == SIDE:
            return self.element("aside aside div", SIDE, f"<h3>{self.text(1, 5, 0)}</h3><p>{self.text(5, 60)}</p>" + self.links(2, 6), 0)
        title = f"<h4>{self.text(1, 4, 0)}</h4>" if self.draw.random() < 0.5 else ""
        return self.element("nav div" if kind == MENU else "div section aside", kind, title + self.links(2, 8), 0)

    def comments(self) -> str:
        some = self.draw.randint(1, 8)
        each = [
            self.element("li li div div article", COMMENTS, f"<b>{self.text(1, 2, 0)}</b><p>{self.text(3, 70)}</p>")
            for _ in range(some)
        ]
        self.telling = max(self.telling, 0.9)  # without a name, comments can't be told from text
        return self.element("section div div ol", COMMENTS, f"<h3>{self.text(1, 3, 0)}</h3>" + "".join(each), 0)

    def article(self) -> str:
        blocks = []
        for _ in range(self.draw.choice([1, 1, 2, 4, 8, 12, 20])):
            kind = self.draw.random()
            long = self.draw.choice([3, 20, 60, 60, 150, 600])
            if kind < 0.76:
                blocks.append(f"<p>{self.text(1, long, self.draw.choice([0, 0.1, 0.1, 0.1, 0.1]))}</p>")
            elif kind < 0.84:
                blocks.append(f"<h2>{self.text(1, 8, 0)}</h2>")
            elif kind < 0.9:
                blocks.append("<ul>" + "".join(f"<li>{self.text(1, 20)}</li>" for _ in range(self.draw.randint(2, 6))) + "</ul>")
            elif kind < 0.94:
                blocks.append(f"<blockquote><p>{self.text(5, 40)}</p></blockquote>")
            elif kind < 0.97:
                rows = "".join(f"<tr><td>{self.text(1, 3, 0)}</td><td>{self.text(1, 5, 0)}</td></tr>" for _ in range(4))
                blocks.append(f"<table>{rows}</table>")
            else:
                blocks.append(f"<pre>{self.text(5, 40)}</pre>")
        for _ in range(self.draw.choice([0, 0, 0, 1, 2])):
            blocks.insert(self.draw.randint(0, len(blocks)), self.intruder())
        title = f"<h1>{self.text(2, 12, 0)}</h1>" if self.draw.random() < 0.85 else ""
        if self.draw.random() < 0.25:
            blocks.append(self.comments())
        inner = "".join(blocks)
        if self.draw.random() < 0.3:
            inner = self.element("div section", BODY, inner)
        return self.element("article article article main div div section", BODY, title + inner, 1)

    def page(self) -> str:
        before = [self.element("header div", HEAD, f"<p>{self.text(1, 6, 0)}</p>" + (self.links() if self.draw.random() < 0.4 else ""), 0)]
        before.append(self.element("nav nav div", MENU, self.links(), 0))
        before += [self.intruder() for _ in range(self.draw.choice([0, 1, 1, 2]))]
        after = [self.intruder() for _ in range(self.draw.choice([0, 0, 1, 2]))]
        if self.draw.random() < 0.35:
            after.insert(0, self.comments())
        after.append(self.element("footer footer div", FOOT, f"<p>&copy; {self.text(2, 30)}</p>" if self.draw.random() < 0.5 else self.text(2, 30), 0))
        before = [x for x in before if self.draw.random() < 0.8]
        inner = "".join(before) + self.article() + "".join(x for x in after if self.draw.random() < 0.85)
        for _ in range(self.draw.choice([0, 0, 1, 2])):
            inner = self.element("div main", None, inner)
        return f"<html><head><title>x</title></head><body data-main='0'>{inner}</body></html>"


def layouts(count: int = 1200) -> list[str]:
    return [Layout(seed).page() for seed in range(count)]
