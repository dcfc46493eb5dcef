"""Code lists of the payment, rate-code and vendor dimensions."""

# Payment codes and their descriptions.
PAYMENT_CODES = [
    (1, "Credit card"), (2, "Cash"), (3, "No charge"),
    (4, "Dispute"), (5, "Unknown"), (6, "Voided trip"),
]

# Rate codes and their descriptions.
RATE_CODES = [
    (1, "Standard rate"), (2, "JFK"), (3, "Newark"), (4, "Nassau or Westchester"),
    (5, "Negotiated fare"), (6, "Group ride"), (99, "Unknown/Null"),
]

# Meter vendors: code, short name, full name.
VENDORS = [
    (1, "CMT", "Creative Mobile Technologies, LLC"),
    (2, "VTS", "VeriFone Inc."),
    (99, "Unknown", "Unknown Vendor"),
]
