"""inquirydesk: weekly classification and reporting of broker territory inquiries on Spark.

A shared mailbox receives franchise brokers' questions about whether a territory is available.
The jobs here assign each message a brand, a broker network and a requested territory, drop
replies and duplicates, and publish weekly fact, unmapped, audit and summary tables.
"""

__version__ = "0.1.0"
