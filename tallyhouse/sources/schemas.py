"""Schemas of the raw inputs, in Spark DDL."""

# Maximum number of columns in an inferred schema, matching the Excel worksheet limit.
MAX_COLUMNS = 16_384

_DELIVERY_SCHEMA = "delivery_id bigint, received_at timestamp_ntz, body string"

TABLE_SCHEMAS = {
    "order_rows": """
        id bigint, customer bigint, createdat string, saleschannel string, totalamount string,
        containerid string, status string, version string, displayid string, extrainfo string,
        integrationid string, preparationtime int, takeouttimeinseconds int, paymentmethod string,
        deliverytime int, city string, updatedat timestamp_ntz, scheduledat timestamp_ntz
    """,
    "customer_rows": """
        id bigint, name string, taxid string, gender string, dateofbirth date, status int,
        phone string, email string, externalcode string, enrichedat timestamp_ntz,
        enrichedby string, createdat timestamp_ntz, createdby string, updatedat timestamp_ntz,
        updatedby string
    """,
    "sheet_rows": """
        sheet_row bigint, id bigint, name string, channel string, rating double, coupons int,
        optin boolean
    """,
    "listings": """
        id bigint, city string, area double, rooms int, bathroom int, parking_spaces int,
        floor int, animal string, furniture string, hoa string, rent_amount string,
        property_tax string, fire_insurance string, total string
    """,
    "rent_requests": "request_id bigint, sent_at timestamp_ntz, body string",
    "order_docs": _DELIVERY_SCHEMA,
    "customer_docs": _DELIVERY_SCHEMA,
    "study_groups": "group_name string, total bigint, passed bigint",
    "matrix_cells": "matrix_name string, row_label string, col_label string, cell_value double",
}

# Identifiers in input files are read as strings to preserve leading zeros.
ORDER_FILE_SCHEMA = "id string, customer string, createdat string, saleschannel string, totalamount string"

CUSTOMER_FILE_SCHEMA = """
    id string, name string, gender string, dateofbirth date, status int, phone string, email string
"""

ENRICHMENT_SHEET_SCHEMA = """
    id string, name string, channel string, rating double, coupons int, optin boolean,
    lastcontact date
"""

ORDER_EXPORT_RECORD_SCHEMA = """
    id bigint, customer bigint, createdAt timestamp_ntz, salesChannel string, status string,
    totalAmount double
"""

RENT_REQUEST_SCHEMA = """
    city string, area double, rooms int, bathroom int, parking_spaces int, floor int,
    animal string, furniture string, hoa double, property_tax double, fire_insurance double
"""

ORDER_DOCUMENT_SCHEMA = """
    id string, displayId string, companyId string, containerId string, status string,
    salesChannel string, orderType string, orderTiming string, isTest boolean, scheduled boolean,
    takeOutTimeInSeconds int, version string, extraInfo string,
    createdAt timestamp_ntz, updatedAt timestamp_ntz, scheduledAt timestamp_ntz,
    merchant struct<id: string, name: string, doc: string, docType: string>,
    total struct<
        benefits: double, deliveryFee: double, subTotal: double, additionalFees: double,
        orderAmount: double>,
    items array<struct<
        id: string, productId: string, index: int, name: string, observations: string,
        quantity: int, unitPrice: double, optionsPrice: double, totalPrice: double,
        options: array<struct<
            id: string, index: int, name: string, quantity: int, unitPrice: double,
            totalPrice: double>>>>,
    customer struct<
        id: string, name: string, email: string, ordersCountOnMerchant: int,
        phone: struct<number: string>>,
    deliverer struct<
        id: string, nickName: string, collectedAt: timestamp_ntz, deliveredAt: timestamp_ntz>,
    delivery struct<
        mode: string, deliveredBy: string, deliveryDateTime: timestamp_ntz, preparationTime: int,
        deliveryAddress: struct<
            city: string, state: string, postalCode: string,
            coords: struct<latitude: double, longitude: double>>>,
    payments struct<
        pending: double, prepaid: double,
        methods: array<struct<
            method: string, currency: string, type: string, prepaid: boolean, value: double>>>,
    actions array<struct<status: string, createdAt: timestamp_ntz, user: string>>
"""

# Addresses have no fixed schema, so they are declared as variants and kept as JSON strings.
CUSTOMER_DOCUMENT_SCHEMA = """
    id string, name string, taxId string, gender string, dateOfBirth date, status int,
    externalCode string, isEnriched boolean, createdAt timestamp_ntz, updatedAt timestamp_ntz,
    customerAddress array<variant>,
    customerPhone array<struct<
        countryCode: string, areaCode: string, phoneNumber: string, type: int,
        isDefault: boolean, status: int>>,
    customerEmail array<struct<email: string, type: int, isDefault: boolean, status: int>>,
    segmentCustomer array<struct<
        segmentId: string,
        segment: struct<id: string, storeId: string, name: string, title: string>>>,
    customerStore array<struct<customerId: string, storeId: string, createdAt: timestamp_ntz>>
"""
