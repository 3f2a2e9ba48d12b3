"""Naive single-machine reference implementations used to verify the Spark jobs."""

import hashlib
import html
import json
import math
import re
from collections import defaultdict
from itertools import combinations, pairwise
from urllib.parse import urljoin

import numpy as np

from pulsemill.declarations import POST_FEATURES

DECIMAL_REGEX = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def design_matrix(posts):
    """Return the feature matrix, feature names and target for a pandas DataFrame of post metrics."""
    columns, one_hot_columns = {}, {}
    for name, feature_type in POST_FEATURES.items():
        x = posts[name].astype(float)
        if feature_type == "binary":
            columns[name] = x.fillna(0.5)
        elif feature_type == "categorical":
            one_hot_columns |= {
                f"{name}={level:g}": x.fillna(0) == level
                for level in sorted(set(x.fillna(0) + 0.0))
            }
        else:
            x = x.fillna(x.median() if x.count() else 0)
            q25, q75 = x.quantile([0.25, 0.75])
            x = x.clip(q25 - 3 * (q75 - q25), q75 + 3 * (q75 - q25))
            columns[name] = (x - x.min()) / (x.max() - x.min() or 1)
    target = columns.pop("comments_next").to_numpy()
    return (
        np.column_stack(list((columns | one_hot_columns).values())).astype(float),
        list(columns | one_hot_columns),
        target,
    )


def compute_linear_weight_history(
    features, target, optimizer, learning_rate, steps=700
):
    """Return the weights (intercept last) after each full-batch gradient step, starting from zero."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    first_moment = 0
    second_moment = 0
    history = []
    for t in range(1, steps + 1):
        update = gradient = x.T @ (x @ weights - target) / len(x)
        if optimizer == "adam":
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.999 * second_moment + 0.001 * gradient**2
            update = (
                first_moment
                / (1 - 0.9**t)
                / (np.sqrt(second_moment / (1 - 0.999**t)) + 1e-10)
            )
        weights = weights - learning_rate * update
        history.append(weights)
    return np.array(history)


def logits(layers, weights, inputs):
    x, offset = np.asarray(inputs), 0
    for layer_index, (fan_in, fan_out) in enumerate(pairwise(layers)):
        layer_weights = np.reshape(
            weights[offset : offset + fan_out * (fan_in + 1)], (fan_out, fan_in + 1)
        )
        x = (x * (x.real > 0) if layer_index else x) @ layer_weights[
            :, :-1
        ].T + layer_weights[:, -1]
        offset = offset + layer_weights.size
    return x


def softmax(scores):
    exp_scores = np.exp(scores - scores.real.max(axis=-1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)


def cross_entropy(layers, weights, inputs, labels):
    return -np.log(
        softmax(logits(layers, weights, inputs))[np.arange(len(labels)), labels]
    ).mean()


def loss_gradient(layers, weights, inputs, labels):
    """Compute the gradient by complex-step differentiation, which is exact and needs no backpropagation."""
    perturbed_weights = np.asarray(weights) + 1e-30j * np.eye(len(weights))
    return np.array(
        [
            cross_entropy(layers, w, inputs, labels).imag * 1e30
            for w in perturbed_weights
        ]
    )


def shapley_values(value_fn, n_features):
    """Compute exact Shapley values by evaluating ``value_fn`` on every feature coalition."""
    return [
        sum(
            (value_fn({*coalition, feature}) - value_fn(set(coalition)))
            / (n_features * math.comb(n_features - 1, size))
            for size in range(n_features)
            for coalition in combinations(set(range(n_features)) - {feature}, size)
        )
        for feature in range(n_features)
    ]


def parse_message_fields(text):
    """Parse a JSON object, keeping numbers as their original strings. Return ``None`` for any other input."""
    try:
        value = json.loads(text, parse_int=str, parse_float=str, parse_constant=int)
    except (TypeError, ValueError):
        return None
    if not isinstance(value, dict):
        return None
    return {
        name: json.dumps(field) if isinstance(field, (bool, list, dict)) else field
        for name, field in value.items()
    }


def number(text):
    return float(text) if text is not None and DECIMAL_REGEX.fullmatch(text) else None


def featurize_message(fields):
    def one_hot_encode(name, *categories):
        return [
            float(fields.get(name) not in categories),
            *[float(fields.get(name) == value) for value in categories],
        ]

    def min_max_scale(name, low, high):
        value = number(fields.get(name))
        return 0.5 if value is None else (value - low) / (high - low)

    features = [
        *one_hot_encode("client_type", "WEB", "MOB", "API"),
        *one_hot_encode("object_type", "Photo", "Post", "Video"),
        *one_hot_encode("resource_type", "3", "6", "7", "8", "14"),
        min_max_scale("num_dislikes", 0, 2e6),
        min_max_scale("ctr_negative", 0, 17),
        min_max_scale("num_likes", -2e3, 8e6),
        min_max_scale("num_symbols", 0, 64e3),
    ]
    return features, min_max_scale("num_photos", 0, 326)


def online_weights(messages, base=0.0, penalty=0.0):
    """Run gradient descent on one-second micro-batches and return ``(batch_at, slot, n_rows, weight)`` rows."""
    batches = defaultdict(list)
    for message in messages:
        if (fields := parse_message_fields(message["msg_value"])) is not None:
            batches[message["arrived_at"].replace(microsecond=0)].append(
                featurize_message(fields)
            )
    weights, rows = np.full(18, base), []
    for batch_at, examples in sorted(batches.items()):
        x, y = map(np.array, zip(*examples, strict=True))
        for t in range(1, 51):
            step = (
                0.1
                / math.sqrt(t)
                * (x.T @ (x @ weights - y) / len(y) + penalty * (weights - base))
            )
            weights = weights - step
            if t > 1 and np.linalg.norm(step) < 0.001 * max(1, np.linalg.norm(weights)):
                break
        rows += [
            (batch_at, slot, len(y), weight)
            for slot, weight in enumerate(weights.tolist())
        ]
    return rows


def replay_calls(initial_records, calls):
    """Apply deduplicated API calls in time order and return the final records and each call's outcome."""
    fields = ("query_text", "results", "link_pos")
    state = {record["record_id"]: dict(record) for record in initial_records}
    outcomes = {}
    for call in sorted(
        {c["call_id"]: c for c in calls}.values(),
        key=lambda c: (c["called_at"], c["call_id"]),
    ):
        verb, key = call["verb"], call["record_id"]
        payload = {name: call[name] for name in fields if call[name] is not None}
        has_valid_results = all(
            item
            and item["title"] is not None
            and re.fullmatch(r"(?i)https?://[^/?#\s]\S*", item["uri"] or "")
            for item in call["results"] or []
        )
        is_complete = len(payload) == 3 and 0 <= call["link_pos"] <= 5
        if not {
            "POST": has_valid_results and is_complete,
            "PUT": has_valid_results,
            "DELETE": True,
            "GET": True,
        }.get(verb):
            outcome = "invalid"
        elif verb == "PUT" and not payload:
            outcome = "empty"
        elif verb == "POST":
            outcome = "exists" if key in state else "created"
            state.setdefault(key, {"record_id": key, **payload})
        elif key not in state:
            outcome = "not_found"
        else:
            outcome = {"PUT": "updated", "DELETE": "deleted", "GET": "found"}[verb]
            if verb == "PUT":
                state[key] |= payload
            if verb == "DELETE":
                del state[key]
        outcomes[call["call_id"]] = outcome
    return [tuple(record.values()) for record in state.values()], outcomes


def nearest_documents(searches, documents, k=5, min_certainty=0.7):
    """Return ``(search_id, rank, doc_key, certainty)`` rows from a brute-force k-NN search of ``(id, vector)`` pairs."""

    def normalize_vectors(rows):
        vectors = [
            (key, np.array(v, float))
            for key, v in rows
            if v is not None and None not in v and np.any(v)
        ]
        return [
            (key, v / np.linalg.norm(v)) for key, v in vectors if not np.isnan(v).any()
        ]

    hits = []
    candidates = normalize_vectors(documents)
    for search_id, query in normalize_vectors(searches):
        scored = sorted(
            (-(1 + float((query * v).sum())) / 2, key)
            for key, v in candidates
            if len(v) == len(query)
        )
        hits += [
            (search_id, rank, key, -c)
            for rank, (c, key) in enumerate(scored[:k], 1)
            if -c >= min_certainty
        ]
    return hits


class Node:
    """An element in a minimal HTML tree parsed with regular expressions."""

    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children = []

    @classmethod
    def parse(cls, page):
        root = current = cls("", {}, None)
        visible_html = re.sub(
            r"(?is)<!--.*?-->|<(script|style)\b.*?</\1>|<!doctype[^>]*>", "", page or ""
        )
        for closing, tag, raw_attrs, text in re.findall(
            r"""<(/?)(\w+)((?:"[^"]*"|'[^']*'|[^>])*)>|([^<]+)""", visible_html
        ):
            tag = tag.lower()
            if text:
                current.children.append(html.unescape(text))
            elif closing:
                open_node = current
                while open_node and open_node.tag != tag:
                    open_node = open_node.parent
                current = open_node.parent if open_node else current
            else:
                attrs = re.findall(
                    r"""(\w+)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", raw_attrs
                )
                node = cls(
                    tag,
                    {
                        name.lower(): html.unescape("".join(value))
                        for name, *value in attrs
                    },
                    current,
                )
                current.children.append(node)
                current = current if tag in ("br", "img", "meta") else node
        return root

    def descendants(self):
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.descendants()

    def with_class(self, name, whole=False):
        classes = (
            (node, node.attributes.get("class", "")) for node in self.descendants()
        )
        return [
            node
            for node, value in classes
            if name in ([value] if whole else value.split())
        ]

    def first(self, name, whole=False):
        return next(iter(self.with_class(name, whole)), Node("", {}, None))

    def text(self):
        delimiter = "\0" if re.fullmatch(r"br|p|div|ul|li|h[1-6]", self.tag) else ""
        return (
            delimiter
            + "".join(
                child if isinstance(child, str) else child.text()
                for child in self.children
            )
            + delimiter
        )

    def lines(self, separator=" "):
        return separator.join(
            " ".join(line.split()) for line in self.text().split("\0") if line.split()
        )

    def link(self, base_url):
        return (
            urljoin(base_url, self.attributes["href"])
            if "href" in self.attributes
            else None
        )


def cards(fetch):
    """Return ``(title, uri)`` for each card on a fetched listing page."""
    page = Node.parse(fetch["html"])
    section = fetch["site_section"]
    offers = [
        (item.first("offer-head").attributes, item.first("offer-link"))
        for item in page.with_class("offer-item")
    ]
    cards_by_section = {
        "partners": [
            (card.lines(), card.parent) for card in page.with_class("partner-title")
        ],
        "offers": [
            (f"{attrs.get('title', '')} - {attrs.get('subtitle', '')}", link)
            for attrs, link in offers
        ],
        "gifts": [
            (card.lines(" - "), card)
            for card in page.with_class("gift-card tile", whole=True)
        ],
        "coupons": [
            (card.lines(" - ") + " points", card)
            for card in page.with_class("coupon-card")
        ],
    }
    return [
        (title, link.link(fetch["url"]))
        for title, link in cards_by_section.get(section, [])
    ]


def description(fetch):
    page = Node.parse(fetch["html"])
    if fetch["page_kind"] == "external":
        return (
            next(
                (node.lines() for node in page.descendants() if node.tag == "body"),
                None,
            )
            or None
        )
    elements = {
        "partners": page.first("partner-about"),
        "offers": page.first("offer-about"),
        "gifts": page.first("gift-about", whole=True),
        "coupons": page.first("coupon-info").first("rich-text"),
    }
    return (
        fetch["site_section"] in elements
        and elements[fetch["site_section"]].lines()
        or None
    )


def crawl_documents(fetches):
    """Return ``(fetch_id, card_no, crawl_at, title, uri, content, source)`` rows, each title's latest version last."""
    latest_fetches = {
        (f["crawl_at"], f["url"]): f
        for f in sorted(fetches, key=lambda f: f["fetch_id"])
    }
    pages = {(*key, fetch["page_kind"]): fetch for key, fetch in latest_fetches.items()}
    sections = ["partners", "offers", "gifts", "coupons"]
    listings = [
        f
        for f in latest_fetches.values()
        if f["page_kind"] == "listing" and f["site_section"] in sections
    ]
    documents = []
    for listing in sorted(
        listings,
        key=lambda f: (f["crawl_at"], sections.index(f["site_section"]), f["fetch_id"]),
    ):
        crawl_at = listing["crawl_at"]
        section = listing["site_section"]
        for card_no, (title, uri) in enumerate(cards(listing), start=1):
            detail = pages.get((crawl_at, uri, "detail"))
            content = (title, "title")
            site_url = (
                detail
                and section == "partners"
                and Node.parse(detail["html"]).first("partner-site").link(uri)
            )
            if detail and description(detail):
                content = (
                    f"{title} " if section in ("offers", "gifts") else ""
                ) + description(detail), "description"
            elif site_url:
                external = pages.get((crawl_at, site_url, "external"))
                content = external and description(external) or "", "external"
            documents.append(
                (listing["fetch_id"], card_no, crawl_at, title, uri, *content)
            )
    return documents


def catalog(existing_docs, fetches):
    """Upsert crawled documents in order and return ``(doc_key, title, uri, content, written_at, n_crawls)`` rows."""
    documents = {
        d["doc_key"]: (d["title"], d["uri"], d["content"], d["written_at"])
        for d in existing_docs
    }
    crawls = defaultdict(set)
    for _, _, crawl_at, title, uri, content, _ in crawl_documents(fetches):
        key = hashlib.md5(title.encode()).hexdigest()
        documents[key] = (title, uri, content, crawl_at)
        crawls[key].add(crawl_at)
    return [(key, *document, len(crawls[key])) for key, document in documents.items()]
