"""Synthetic used-car market data for tests, with skewed keys and deliberately malformed text.

One listing, one brand, one model name and one group of duplicates each account for a large share
of their table. Pages express the same content in varied HTML and omit sections at random.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

from forecourt.schemas import MEASURES, PRICE_REQUESTS, USED_CAR, LONG
from tests.by_hand import LABELS
from tests.support import make_listing

CHOICES = {
    "brand": [
        "TORVANE",
        "TORVANE",
        "HOKUMI",
        "K.V.R.",
        "kvr ",
        "Marvex-Olt",
        "ŠKØ",
        "-",
    ],
    "color": [
        "White",
        "white",
        "Black",
        "Others",
        "Pearl\twhite",
        "Red",
        "Blue",
        "Grey",
        "",
    ],
    "fuel_type": ["Petrol", "Petrol", "Diesel", "Petrol-Electric", "Electric"],
    "transmission": ["Auto", "Auto", "Manual"],
    "vehicle_type": ["SUV", "SUV", "Mid-Sized Sedan", "Van\n", "All"],
}
WORDS = [
    "Alpha",
    "beta",
    "Élan",
    "限定版",
    "2.0A",
    '"GT"',
    "x",
    "★",
    "a,b",
    "Plus\\",
    "sport_1",
]
CELL_VALUES = [
    "$1,234.50 /yr",
    "2,019 km (1.5k)",
    "More than 6",
    "less THAN 2",
    "A&amp;B",
]
WEEKLY_URL = "https://cars.example/used_cars/listing.php?BRSR={}00&RPG=100"
BACKFILL_URL = "https://cars.example/used-cars/listing?avl=&limit=50&page={}"


class SyntheticMarket(random.Random):
    def one_of(self, *choices):
        return self.choice(choices)

    def mostly(self, default, *alternatives):
        return default if self.random() < 0.85 else self.choice(alternatives)

    def moment(self):
        return datetime(2025, 3, 1) + timedelta(
            hours=self.randrange(2000), microseconds=250
        )

    def with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 20) + rows[:1] * (len(rows) // 2)
        return self.sample(rows, len(rows))

    def with_gaps(self, row, *required):
        null_column = self.mostly(None, *(name for name in row if name not in required))
        return row | {null_column: None} if null_column else row

    def scrape(self, ids=1000):
        # Use a shared scale factor so that a car's measures are correlated, as in real data.
        baseline = make_listing(0)
        scale = self.uniform(0.3, 2)
        measures = {
            name: round(float(baseline[name]) * scale * self.uniform(0.85, 1.15))
            for name in MEASURES
            if name in baseline
        }
        name = self.one_of("Torvane Alpha", *[" ".join(self.choices(WORDS, k=4))] * 2)
        details = {
            "car_model": self.mostly(name, "", f" {name}\n{name} " * 30),
            "price": self.mostly(1, 1, 1, 1, 0, 1.5)
            * (measures["dereg_value"] ** 2 // 10**6 * 100),
            "manufactured_year": self.randint(2005, 2026),
            "no_of_owners": self.randint(0, 3),
            "scraped_datetime": self.moment(),
            "posted_datetime": date(2025, 3, self.randint(1, 15)),
            "active": self.mostly(True, False),
        }
        categories = {name: self.choice(values) for name, values in CHOICES.items()}
        key = self.one_of(7, self.randrange(ids), self.randrange(ids))
        return self.with_gaps(
            make_listing(key, **measures | details | categories), "used_car_id"
        )

    def request(self, key):
        car = self.scrape() | {"request_id": key, "requested_at": self.moment()}
        return {
            field.name: (
                int(value) if field.dataType == LONG and value is not None else value
            )
            for field, value in zip(PRICE_REQUESTS, map(car.get, PRICE_REQUESTS.names))
        } | {"coe_left": self.mostly(60, -1, 0)}

    def element(self, tag, content, **attributes):
        if "of_class" in attributes:
            class_template = self.one_of("{}", "a {}", "{}\nb")
            attributes["class"] = class_template.format(attributes.pop("of_class"))
        attributes |= self.mostly(
            {}, {"title": "1 > 0 <b>"}, {"data-class": "row_title"}
        )
        quote = self.one_of('"', "'")
        tag = self.mostly(tag, tag.upper())
        rendered = [
            f" {name}={quote}{value}{quote}" for name, value in attributes.items()
        ]
        return (
            f"<{tag}{''.join(self.sample(rendered, len(rendered)))}>{content}</{tag}>"
        )

    def text(self, text):
        template = self.mostly(
            "{}", "<b>{}</b>", "\n {}&nbsp;", "<div>{}</div>", "N.A.", ""
        )
        return template.format(text)

    def maybe(self, markup):
        return self.mostly(
            markup, "", f"<!-- {markup} -->" if "<!--" not in markup else ""
        )

    def day(self):
        day = f"{self.randint(12, 18)}-Mar-2025"
        return self.mostly(day, day.upper(), "5-Dec-2024", "31-Feb-2025", "today")

    def link(self):
        query = self.mostly("ID={}&DL=1", "CID=1&ID={}&DL=1", "ID=x{}&DL=1", "ID={}")
        return "/used_cars/info.php?" + query.format(
            self.one_of(7, self.randrange(980, 1040))
        )

    def fetch(self, key, url, html):
        html = self.mostly(html, html, html, None, " \n", "<h1>Busy</h1>")
        return {"page_id": key, "url": url, "fetched_at": self.moment(), "html": html}

    def result_page(self, key):
        parts = [
            self.element(
                "div", "<b>1,234</b> cars", of_class="styles_result_count__tWt03"
            )
        ]
        for _ in range(self.randrange(12)):
            href = self.mostly("https://cars.example", "") + self.link().replace(
                "&", "&amp;"
            )
            anchor = self.element(
                "a", "car", of_class="styles_text_link__wBaHL", href=href
            )
            posted = self.text(f"Posted {self.day()}")
            parts += [
                anchor * 2,
                self.element("div", posted, of_class="styles_posted_date__ObxTu"),
            ]
        page_numbers = f"<li>1</li><li>{self.text(9)}</li>"
        parts.append(self.element("ul", page_numbers, of_class="pagination"))
        url = self.one_of(WEEKLY_URL, BACKFILL_URL).format(key % 14)
        return self.fetch(key, url, "\n".join(map(self.maybe, parts)))

    def json_block(self):
        fields = {
            "model": self.mostly("Élan </b> 2.0A", "", "A; B", 5),
            "make": "Hokumi",
            "brand": self.mostly({"name": "TORVANE"}, "TORVANE", {"name": ""}),
            self.mostly("color", "Color"): "White",
            "vehicleEngine": {"fuelType": self.one_of("Petrol", "Electric")},
            "offers": {"price": self.mostly(50000.5, "61000", "POA", 0, None, [1])},
            "mileageFromOdometer": self.mostly({"value": "70000"}, {"value": 0}, []),
            "bodyType": self.mostly("SUV", ""),
            "vehicleModelDate": self.one_of(2019, "2020"),
        }
        payload = {
            key: value for key, value in fields.items() if self.mostly(True, False)
        }
        text = json.dumps({"@context": "x"} | payload, indent=self.one_of(None, 1))
        return self.mostly(text, text[:-3])

    def spec_cell(self, label):
        value = self.choice(CELL_VALUES)
        title = self.element(
            "div", self.mostly(label, '<img src="i">'), of_class="row_title"
        )
        info = self.element(
            self.mostly("div", "span"), self.text(value), of_class="row_info"
        )
        pair = title + self.mostly("", "<br>", "<i>hint</i>") + self.maybe(info)
        return self.mostly(f"<div>{pair}</div>", pair)

    def row(self, *cells, **attributes):
        return self.element(
            "tr", "".join(self.element("td", cell) for cell in cells), **attributes
        )

    def listing_page(self, key):
        coe_left = self.one_of("(3yrs 1mth 5days COE left)", "(1yr)", "(expired)", "")
        rows = [
            self.row("Price", self.text("$80,000"), of_class="row_bg"),
            self.row(
                "A",
                self.text("$9,100 /yr"),
                "B",
                self.day() + coe_left,
                of_class="row_bg",
            ),
            self.row("".join(self.spec_cell(label) for _, label in LABELS)),
            self.row("Type", self.element("a", self.text("Van")), of_class="row_bg1"),
            self.row(
                "Status",
                self.element("span", self.one_of("Available for sale", "SOLD")),
            ),
        ]
        dates = f"Posted on: {self.day()}&nbsp;| Last\nUpdated  on:{self.day()}"
        parts = [
            self.element("script", self.json_block(), type="application/ld+json"),
            self.element(
                "script", f"window._loopaData = {self.json_block().replace('@', '')};"
            ),
            self.element("a", self.text("Kia &#201;lan (new)"), of_class="globaltitle"),
            self.element("table", "".join(map(self.maybe, rows)), id="carInfo"),
            self.element("div", dates, id="usedcar_postdate"),
        ]
        html = "".join(map(self.maybe, parts))
        return self.fetch(key, f"https://cars.example{self.link()}", html)

    def landed_file(self, key):
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=self.one_of("\n", "\r\n"))
        writer.writerow(USED_CAR.names)
        for _ in range(self.randrange(12)):
            record = list(self.scrape(ids=1500).values())
            record[self.randrange(27)] = self.one_of(
                "106.5", "-0.5", "N.A.", "1,415", "2025-02-30"
            )
            writer.writerow(self.mostly(record, record + ["extra"], []))
        content = self.mostly(buffer.getvalue(), buffer.getvalue()[:-150], None)
        return {
            "file_name": f"{key}.csv",
            "landed_at": self.moment(),
            "csv_text": content,
        }

    def response(self, key):
        records = [
            {
                "_id": self.mostly(self.randrange(60), "1,007", None),
                "month": self.mostly("2025-03", "2025-13"),
                "vehicle_class": self.one_of("A", " B ", ""),
                "premium": self.mostly(self.randrange(10**5), "-", "12,000"),
            }
            for _ in range(self.randrange(8))
        ]
        text = json.dumps({"result": {"records": records}})
        body = self.mostly(text, text[:-1], '{"error": 1}', None)
        return {
            "page_id": key,
            "page_offset": 0,
            "fetched_at": self.moment(),
            "body": body,
        }

    def bidding_result(self, key):
        measures = {
            name: self.randrange(900) for name in ("quota", "bids_received", "premium")
        }
        bidding = {
            "month": date(2024, self.randint(1, 9), 1),
            "vehicle_class": self.choice("AB"),
        }
        result = {"coe_id": key % 30, "timestamp": self.moment()} | bidding | measures
        return self.with_gaps(result, "coe_id")

    def tables(self):
        def generate_rows(make_row, count):
            return self.with_copies([make_row(key) for key in range(count)])

        return {
            "used_car": self.with_copies(
                [make_listing(7), *(self.scrape() for _ in range(1500))]
            ),
            "index_pages": generate_rows(self.result_page, 40),
            "listing_pages": generate_rows(self.listing_page, 400),
            "landed_batches": generate_rows(self.landed_file, 60),
            "coe_api_pages": generate_rows(self.response, 40),
            "coe_price": generate_rows(self.bidding_result, 40),
            "price_requests": generate_rows(self.request, 200),
            "form_options": [
                {"field_name": name, "choice": choice}
                for name, choices in CHOICES.items()
                for choice in dict.fromkeys(choices[:-1])
            ],
            "word_vectors": [
                {"word": word, "weights": [self.gauss(0, 1) for _ in range(16)]}
                for word in ("alpha", "beta", "élan", "20a", "torvane")
            ],
        }
