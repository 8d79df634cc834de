"""Edge-case and malformed input files, documents and requests.

All personal data and corrupted text in this module are synthetic.
"""

import json
from datetime import date, datetime

from tests.workbook_builder import workbook

ORDER_HEADER = "id,customer,createdAt,salesChannel,totalAmount"

TEXT_FILES = {
    "orders": [
        '\ufeff" TotalAmount ";ID;customer;createdat;SALESCHANNEL;note\r\n'
        '10.5;1;007;03/04/2024;"A;PP";"two\r\nlines"\r\n'
        "\r\n"
        '1,5;2;007;2024-04-30T23:00:00-03:00;"say ""hi""";\r\n'
        ";3;8\r\n"
        '7;;8;01/01/2024;"";""""\r\n'
        "1;4;;01/01/2024;APP;no customer\r\n"
        "1;5;8;01/01/2024;APP;note;one too many\r\n"
        '2;6;9; 1/1/2024 ;"\n\n";last line without an end',
        f"{ORDER_HEADER}\n1,8,31/02/2024,a;b,NaN\n1,8,31/02/2024,a;b,NaN\n,,,,,\n",
        f'{ORDER_HEADER}\n7,9,01/05/2024,"{"long, " * 50_000}",3\n',
        f"{ORDER_HEADER}\n",
        f"{ORDER_HEADER}, ID\n1,2,3,4,5,6\n",
        "id,customer\n1,2\n",
        f"\n{ORDER_HEADER}\n1,2,3,4,5\n",
        "",
    ],
    "customers": [
        "id;name;dateOfBirth;status;unknown\n007; Ana ;29/02/2000;1.0;x\n8;Bo;29/02/2001;2.5\n"
        "8;Bo;2001-02-28T23:00:00-03:00;3000000000\n;No id;;1e0\n",
        'email,ID\n"a@example.test",10\n""\n   \n',
        "name\nNo id column\n",
    ],
    "listings": [
        " Rent Amount (R$) ,ID,Parking Spaces,area,(city)\n"
        '"R$ 1,200.50",9007199254740993,2.0,1e2,São Paulo\n'
        "n/a,1.5,-1,inf,\n",
        "hoa (R$),HOA\n1,2\n",
        "unknown\nvalue\n",
        "file_name,,a.b,wide,blank\n+1, 2 ,1.5,9223372036854775808,\n-1,x,2,1,\n",
    ],
    "order_json": [
        '[{"id": 1, "customer": 2, "createdAt": "03/04/2024", "totalAmount": 1e1, "extra": [1]},\n'
        ' {"id": "1", "customer": 2.5, "salesChannel": 7, "status": "\\u00e9", "totalAmount": "3"},'
        ' {"ID": 1, "customer": 99999999999999999999, "totalAmount": true}, {}]',
        " [ ] ",
        '[{"id": 1}, {"id": 2',
        '[{"id": 1}] trailing',
        '[{"id": 1}], [{"id": 2}]',
        '[{"id": 1}, 2]',
        '[{"id": 1}, null]',
        '{"id": 1}',
        "",
    ],
}

SHEET_HEADER = [
    " LastContact",
    "ID",
    "name",
    "optIn",
    "rating",
    "coupons",
    "channel",
    "tier",
]
RICH_TEXT = (
    b't="inlineStr"><is><r><t>Ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></is>'
)
WORKBOOKS = {
    "full.xlsx": workbook(
        [
            SHEET_HEADER,
            [date(2024, 2, 29), "007", " Ana & co ", True, 4.5, 2, "APP", "gold"],
            None,
            [45000.75, 8, RICH_TEXT, False, 3, 2.5, None, "gold"],
            ["yesterday", 8e0, 5, "sim", "high", "two", b't="e"><v>#N/A</v>'],
            [date(2024, 1, 1), 8.5, None, True, None, 1],
            [None, None],
            [None] * 9 + ["beyond the header"],
        ]
    ),
    "no_id.xlsx": workbook([["name"], ["Inline"]], shared_strings=False),
    "header_only.xlsx": workbook([SHEET_HEADER]),
    "repeated.xlsx": workbook([["id", " ID "], [1, 2]]),
    "cut_off.xlsx": workbook([SHEET_HEADER])[:200],
    "bad_xml.xlsx": workbook([["id"], [1], [b"><v>"]]),
    "empty.xlsx": b"",
}

INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "[{}]",
    '"{}"',
    '{"id": "x"',
    '{"id": "x",}',
    "{'id': 'x'}",
]
INVALID_JSON_OBJECTS += [
    '{"id": "x"} more',
    '{"id": "x"}{}',
    '{"id": "x"}, {}',
    '{"id": "x"}] []',
]
INVALID_JSON_OBJECTS += ['{"id": NaN}', '{"id": 01}', '{"id": "a\tb"}']

ORDERS = [
    {"id": "a", "updatedAt": "02/01/2024", "status": "NEW", "customer": {"id": "c"}},
    {
        "id": "a",
        "updatedAt": "2024-01-01T23:00:00-03:00",
        "total": {"orderAmount": 0.1},
    },
    {"id": "a", "updatedAt": "01/01/2024", "status": "OLD", "items": []},
    {
        "id": "b",
        "customer": {"id": "c"},
        "createdAt": "01/03/2024",
        "total": {"orderAmount": 5},
    },
    {
        "id": "b",
        "customer": {"id": "c"},
        "createdAt": "31/01/2024",
        "total": {"orderAmount": "5"},
    },
    {
        "id": "e",
        "actions": [{"status": "PLACED", "createdAt": "01/03/2024 9:30", "user": "u"}],
    },
    {
        "id": "f",
        "integrationId": None,
        "cancellation": {"by": [1]},
        "items": [{"code": "k"}],
    },
    {"id": "", "customer": {"id": "unknown"}, "createdAt": "01/03/2024"},
    {
        "ID": "no id",
        "status": 3,
        "customer": "c",
        "merchant": [],
        "items": {},
        "createdAt": 5,
    },
    {
        "id": 7,
        "payments": {"methods": [{"method": "PIX"}, {}]},
        "total": {"orderAmount": True},
    },
    {
        "id": "items",
        "payments": {"methods": [None, {"method": "second"}]},
        "items": [
            {
                "name": "é\n",
                "quantity": 2,
                "unitPrice": 1,
                "options": [{"name": "x"}, None, 4],
            },
            {"productId": 1, "quantity": "2", "totalPrice": "3", "options": []},
            {"quantity": 2.5, "options": "none"},
            {"quantity": 3_000_000_000, "options": None},
            None,
            [[1]],
        ],
    },
    {},
]

CUSTOMERS = [
    {
        "id": "c",
        "name": "Ana",
        "dateOfBirth": "2000-02-29T23:00:00-03:00",
        "status": 1,
        "customerPhone": [
            {"phoneNumber": "1", "isDefault": "true"},
            {
                "countryCode": "55",
                "areaCode": None,
                "phoneNumber": "2",
                "isDefault": True,
            },
            {"phoneNumber": "3", "isDefault": True},
        ],
        "customerEmail": [
            {"email": "first@example.test"},
            {"email": "b", "isDefault": False},
        ],
        "customerAddress": [{"street": "Rua A"}],
        "segmentCustomer": [
            {"segmentId": "s", "segment": {"id": "inner", "name": "New"}}
        ],
        "customerStore": [{"customerId": "other", "storeId": "1"}, {}],
    },
    {
        "id": "d",
        "name": "Old",
        "updatedAt": "01/01/2024",
        "customerPhone": [{"areaCode": 21}],
    },
    {
        "id": "d",
        "name": "Undated",
        "status": "1",
        "customerPhone": [],
        "customerStore": "none",
    },
    {"name": "No id", "status": 1.5, "customerPhone": [None], "customerEmail": [3]},
]

RENT_REQUEST = {
    "city": "São Paulo",
    "area": 70.5,
    "rooms": 2,
    "bathroom": 1,
    "parking_spaces": 1,
    "floor": 3,
    "animal": "acept",
    "furniture": "furnished",
    "hoa": 500,
    "property_tax": 80,
    "fire_insurance": 30,
}
RENT_REQUESTS = [
    RENT_REQUEST,
    {
        "extra": 1,
        **dict(reversed(RENT_REQUEST.items())),
        "rooms": "2",
        "floor": 3.0,
        "area": " 70.5 ",
    },
    RENT_REQUEST
    | {"city": "Brasília", "animal": "not acept", "furniture": "", "hoa": -1e300},
    RENT_REQUEST | {"city": "Brasi\u0301lia", "animal": "Acept"},
    RENT_REQUEST
    | {
        "rooms": 2.5,
        "floor": 2**31,
        "area": "1,5",
        "city": 3,
        "hoa": True,
        "animal": None,
    },
    RENT_REQUEST
    | {"bathroom": [1], "property_tax": {"value": 1}, "fire_insurance": "NaN"},
    {},
]


def build_tables():
    def build_json_rows(documents, id_col="delivery_id", timestamp_col="received_at"):
        bodies = [
            json.dumps(doc, indent=i % 2 or None) for i, doc in enumerate(documents)
        ]
        indexed_bodies = enumerate(
            [*bodies, *INVALID_JSON_OBJECTS, '\n {"area": 1e999} ']
        )
        return [
            {id_col: n, timestamp_col: datetime(2024, 1, 1), "body": body}
            for n, body in indexed_bodies
        ]

    requests = build_json_rows(RENT_REQUESTS, "request_id", "sent_at")
    return {
        "export_files": [
            {"file_name": f"{dataset}-{i}", "dataset": dataset, "content": content}
            for dataset, contents in TEXT_FILES.items()
            for i, content in enumerate(contents)
        ],
        "workbook_files": [
            {"file_name": name, "content": content}
            for name, content in WORKBOOKS.items()
        ],
        "order_docs": build_json_rows(ORDERS),
        "customer_docs": build_json_rows(CUSTOMERS),
        "rent_requests": requests + requests[:8],
    }
