"""Slow, simple reference implementations of extraction using stdlib HTML/JSON/CSV/URL parsers."""

import csv
import io
import json
import math
import re
from datetime import date, datetime
from decimal import Decimal
from html.parser import HTMLParser
from urllib.parse import parse_qs, urlsplit

from forecourt.schemas import DATE, BOOLEAN, TIMESTAMP, MONEY, TEXT, USED_CAR, LONG

LABELS = [
    ("mileage", "Mileage"),
    ("road_tax_per_year", "Road Tax"),
    ("dereg_value", "Dereg Value"),
    ("coe_value", "COE"),
    ("engine_capacity_cc", "Engine Cap"),
    ("curb_weight", "Curb Weight"),
    ("manufactured_year", "Manufactured"),
    ("transmission", "Transmission"),
    ("omv", "OMV"),
    ("arf", "ARF"),
    ("power", "Power"),
    ("no_of_owners", "Owners"),
    ("vehicle_type", "Type of Vehicle"),
]
SITE_DATE_PATTERN = r"\d{1,2}-[A-Za-z]{3}-\d{4}"


class Node:
    def __init__(self, tag=None, attributes=(), parent=None):
        self.tag = tag
        self.attributes = dict(attributes)
        self.parent = parent
        self.children = []

    def __bool__(self):
        return self.tag is not None

    def elements(self):
        return [child for child in self.children if isinstance(child, Node)]

    def has(self, class_name):
        return class_name in (self.attributes.get("class") or "").split()

    def all(self, tag=None, of_class=None, **attributes):
        matches = []
        for child in self.elements():
            is_match = (
                tag in (None, child.tag)
                and attributes.items() <= child.attributes.items()
            )
            if is_match and (of_class is None or child.has(of_class)):
                matches.append(child)
            matches += child.all(tag, of_class, **attributes)
        return matches

    def nth(self, index, *args, **attributes):
        matches = self.all(*args, **attributes)
        return matches[index] if -len(matches) <= index < len(matches) else Node()

    def first(self, *args, **attributes):
        return self.nth(0, *args, **attributes)

    def raw_text(self):
        return "".join(c if isinstance(c, str) else c.raw_text() for c in self.children)

    @property
    def text(self):
        return self.raw_text().strip()


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node("document")

    def handle_starttag(self, tag, attrs):
        node = Node(tag, attrs, self.current)
        self.current.children.append(node)
        if tag not in ("br", "img", "meta", "hr"):
            self.current = node

    def handle_endtag(self, tag):
        node = self.current
        while node.parent and node.tag != tag:
            node = node.parent
        self.current = node.parent or self.current

    def handle_data(self, data):
        self.current.children.append(data)


def parse_html(html):
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def try_parse(parse_fn, *args):
    try:
        return parse_fn(*args)
    except (ValueError, TypeError):
        return None


def parse_site_date(text, prefix=""):
    match = re.search(f"{prefix}({SITE_DATE_PATTERN})", text)
    parsed = match and try_parse(datetime.strptime, match[1], "%d-%b-%Y")
    return parsed.date() if parsed else None


def parse_digits(text):
    return int(text) if re.fullmatch("[0-9]{1,18}", text) else None


def parse_int_parameter(url, name):
    return parse_digits(parse_qs(urlsplit(url).query).get(name, [""])[0])


def extract_first_number(text):
    match = re.search(r"\d+(\.\d+)?", (text or "").replace(",", ""))
    return Decimal(match[0]) if match else None


def parse_decimal(value):
    return (
        Decimal(str(value))
        if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", str(value))
        else None
    )


def floor_or_none(number):
    return None if number is None else math.floor(number)


def parse_column_value(column, text):
    dtype = USED_CAR[column].dataType
    if dtype == TEXT:
        return text or None
    return (
        extract_first_number(text)
        if dtype == MONEY
        else floor_or_none(extract_first_number(text))
    )


def extract_posted_dates(tree):
    return [
        parse_site_date(div.text)
        for div in tree.all("div", "styles_posted_date__ObxTu")
    ]


def extract_hrefs(tree):
    return [
        anchor.attributes.get("href")
        for anchor in tree.all("a", "styles_text_link__wBaHL")
    ]


def extract_links(page):
    tree = parse_html(page["html"])
    hrefs = [
        href for href in extract_hrefs(tree) if href and "ID=" in href and "DL=" in href
    ]
    urls = dict.fromkeys(
        f"https://cars.example{h}" if h[0] == "/" else h for h in hrefs
    )
    dates = extract_posted_dates(tree) + [None] * len(urls)
    return [
        {
            "page_id": page["page_id"],
            "link_no": index,
            "page_url": page["url"],
            "listing_url": url,
            "used_car_id": parse_int_parameter(url, "ID"),
            "posted_date": dates[index],
        }
        for index, url in enumerate(urls)
    ]


def summarise_index_page(page):
    tree = parse_html(page["html"])
    dates = [posted_date for posted_date in extract_posted_dates(tree) if posted_date]
    total_text = tree.first("div", "styles_result_count__tWt03").text
    return {
        "page_id": page["page_id"],
        "page_offset": parse_int_parameter(page["url"], "BRSR"),
        "total_listings": parse_digits(re.sub(r"\D", "", total_text)),
        "last_page": parse_digits(tree.first("ul", "pagination").nth(-1, "li").text),
        "dated_listings": len(dates),
        "newest_posted": max(dates, default=None),
        "oldest_posted": min(dates, default=None),
    }


def parse_json_object(text):
    value = try_parse(json.loads, text)
    return value if isinstance(value, dict) else None


def extract_json_fields(payload):
    def get_value(*path):
        value = payload
        for key in path:
            value = value.get(key) if isinstance(value, dict) else None
        return value

    def get_string(*path):
        return get_value(*path) if isinstance(get_value(*path), str) else None

    return {
        "model": get_string("model"),
        "make": get_string("make"),
        "brand_name": get_string("brand", "name"),
        "color": get_string("color"),
        "fuel_type": get_string("vehicleEngine", "fuelType"),
        "body_type": get_string("bodyType"),
        "transmission": get_string("vehicleTransmission"),
        "exact_price": parse_decimal(get_value("offers", "price")),
        "price": floor_or_none(parse_decimal(get_value("offers", "price"))),
        "odometer": floor_or_none(
            parse_decimal(get_value("mileageFromOdometer", "value"))
        ),
        "model_year": floor_or_none(parse_decimal(get_value("vehicleModelDate"))),
    }


class ListingPage:
    def __init__(self, row):
        self.row, self.tree = row, parse_html(row["html"])
        self.key = {"page_id": row["page_id"]}
        self.title = self.tree.first("a", "globaltitle").text.split("(")[0].strip()
        self.linked_type = self.tree.first("tr", "row_bg1").first("a").text
        self.json_script = self.tree.first("script", type="application/ld+json")

    def embedded(self):
        scripts = [script.text for script in self.tree.all("script")]
        inline_match = re.search(r"window\._loopaData = ([^;]*);", " ".join(scripts))
        payloads = {
            "json_ld": parse_json_object(
                next((text for text in scripts if "@context" in text), "")
            ),
            "inline": parse_json_object(inline_match[1] if inline_match else ""),
            "none": {},
        }
        source = next(name for name, payload in payloads.items() if payload is not None)
        return self.key | {"source": source} | extract_json_fields(payloads[source])

    def identity(self):
        json_fields = self.embedded()
        html_price = extract_first_number(
            self.tree.first("tr", "row_bg").nth(1, "td").text
        )
        html_mileage = floor_or_none(
            extract_first_number(self.tree.first(None, "row_info").text)
        )
        return self.key | {
            "car_model": json_fields["model"] or self.title or None,
            "brand": json_fields["brand_name"] or json_fields["make"] or None,
            "color": json_fields["color"] or None,
            "fuel_type": json_fields["fuel_type"] or None,
            "price": json_fields["price"] or html_price or None,
            "mileage": json_fields["odometer"] or html_mileage or None,
            "vehicle_type": json_fields["body_type"] or self.linked_type or None,
        }

    def cells(self):
        records = []
        for index, title in enumerate(self.tree.all(None, "row_title")):
            siblings = title.parent.elements()
            following = siblings[siblings.index(title) + 1 :]
            nearest = next(
                (s for s in following if s.has("row_title") or s.has("row_info")),
                Node(),
            )
            text = nearest.text if nearest.has("row_info") else None
            records.append(
                self.key | {"cell_no": index, "label": title.text, "cell_text": text}
            )
        return records

    def labelled(self):
        return {
            column: cell["cell_text"]
            for cell in reversed(self.cells())
            for column, label in LABELS
            if label in cell["label"]
        }

    def specs(self):
        values = [node.text for node in self.tree.all(None, "row_info")]
        texts = dict(zip(dict(LABELS), values)) | self.labelled()
        fields = {
            column: parse_column_value(column, texts.get(column))
            for column, _ in LABELS[1:12]
        }
        if fields["no_of_owners"] is not None:
            owners_text = texts["no_of_owners"].lower()
            fields["no_of_owners"] += ("more than" in owners_text) - (
                "less than" in owners_text
            )
        if self.embedded()["fuel_type"] == "Electric":
            fields["engine_capacity_cc"] = None
        return self.key | fields

    def dates(self):
        row = self.tree.nth(1, "tr", "row_bg")
        registration_text = row.nth(3, "td").text
        coe_match = re.search(r"\((.*?)\)", registration_text, re.S)
        unit_days = {"yr": 365, "mth": 30, "day": 1}
        durations = (
            re.findall(r"(\d+)\s*(yr|mth|day)", coe_match[1]) if coe_match else []
        )
        posted_text = self.tree.first("div", id="usedcar_postdate").text
        return self.key | {
            "depreciation_per_year": extract_first_number(row.nth(1, "td").text),
            "registration_date": parse_site_date(registration_text),
            "coe_left": (
                sum(int(n) * unit_days[unit] for n, unit in durations)
                if coe_match
                else None
            ),
            "posted_datetime": parse_site_date(posted_text, r"Posted\s+on:\s*"),
            "updated_datetime": parse_site_date(
                posted_text, r"Last\s+Updated\s+on:\s*"
            ),
        }

    def backfill(self):
        json_fields = extract_json_fields(parse_json_object(self.json_script.text))
        texts = self.labelled()
        fields = {
            column: parse_column_value(column, texts.get(column))
            for column, _ in LABELS
        } | {
            "car_model": json_fields["model"] or self.title or None,
            "brand": json_fields["brand_name"] or None,
            "color": json_fields["color"] or None,
            "fuel_type": json_fields["fuel_type"] or None,
            "price": json_fields["exact_price"],
            "manufactured_year": json_fields["model_year"],
            "transmission": json_fields["transmission"] or None,
        }
        if not json_fields["model"]:
            fields["brand"] = fields["brand"] or next(iter(self.title.split()), None)
            if fields["price"] is None:
                fields["price"] = extract_first_number(
                    self.tree.first("tr", "row_bg").text
                )
        fields["vehicle_type"] = fields["vehicle_type"] or self.linked_type or None
        status_rows = (
            row for row in self.tree.all("tr") if row.first("td").text == "Status"
        )
        status = next(status_rows, Node()).first("span").text
        return self.key | fields | {"active": "Available for sale" in status}

    def faults(self):
        checks = {"no_id": parse_int_parameter(self.row["url"], "ID") is None}
        if (self.row["html"] or "").strip():
            checks["no_json"] = not self.json_script
            checks["bad_json"] = (
                self.json_script and parse_json_object(self.json_script.text) is None
            )
            checks["no_table"] = not self.tree.first("table", id="carInfo")
            checks["no_posted_date"] = self.dates()["posted_datetime"] is None
        else:
            checks["no_html"] = True
        return [
            self.key | {"fault": f, "url": self.row["url"]}
            for f, failed in checks.items()
            if failed
        ]

    def origin(self):
        return {
            "used_car_id": parse_int_parameter(self.row["url"], "ID"),
            "listing_url": self.row["url"],
            "scraped_datetime": self.row["fetched_at"],
        }

    def weekly_row(self):
        return (
            self.origin()
            | self.identity()
            | self.specs()
            | self.dates()
            | {"active": True}
        )

    def backfill_row(self):
        return self.origin() | self.backfill() | self.dates()


def parse_csv_records(text):
    """Parse CSV text into records, including the header and skipping empty lines."""
    return [
        record for record in csv.reader(io.StringIO(text or "", newline="")) if record
    ]


def parse_csv_value(text, dtype):
    if dtype in (MONEY, LONG):
        return (
            parse_decimal(text)
            if dtype == MONEY
            else floor_or_none(parse_decimal(text))
        )
    if dtype == DATE:
        return (
            try_parse(date.fromisoformat, text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text)
            else None
        )
    if dtype == TIMESTAMP:
        match = re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?", text)
        return try_parse(datetime.fromisoformat, text) if match else None
    return (
        {"true": True, "false": False}.get(text.lower())
        if dtype == BOOLEAN
        else text or None
    )


def get_loadable_records(file):
    rows = (
        {
            field.name: parse_csv_value(text, field.dataType)
            for field, text in zip(USED_CAR, record)
        }
        for record in parse_csv_records(file["csv_text"])[1:]
        if len(record) == len(USED_CAR)
    )
    source_metadata = {"file_name": file["file_name"]}
    return [row | source_metadata for row in rows if row["used_car_id"] is not None]


def get_latest_by_id(rows):
    def sort_key(row):
        return [
            (row[n] is not None, row[n]) for n in ("scraped_datetime", *USED_CAR.names)
        ]

    return {row["used_car_id"]: row for row in sorted(rows, key=sort_key)}
