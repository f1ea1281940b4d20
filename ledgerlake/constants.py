"""Fixed values the ledger jobs agree on.

These are the category lists, statement markers and memo notes that the
jobs share. They are plain data so that callers can pass other values
through each operator's parameters.
"""

from __future__ import annotations

# Categories that never carry a budget.
NO_BUDGET = ("Salary", "Rental income", "Travel")

# Fixed-cost categories left out of the top-percentile expense report.
FIXED_COSTS = ("Monthly fixed cost", "Monthly property expense", "Monthly mortgage expense")

# Routine categories left out of the outlier and overspend reports.
ROUTINE = ("Rental income", "Salary", "Monthly fixed cost", "Monthly property expense")

# The five category groups, in the order an income statement lists them.
CATEGORY_GROUPS = ("Revenue", "Cost of revenue", "Discretionary", "Non-discretionary", "Misc")

# Issuer categories too vague to keep on a card line without a rule or an answer.
VAGUE_ISSUER_CATEGORIES = ("Bills & Utilities", "Professional Services", "Personal")

# Card-statement description of a payment to the card itself.
CARD_PAYMENT_DESCRIPTION = "AUTOMATIC PAYMENT - THANK"

# Lower-case text marking a bank line that pays a card bill.
BANK_CARD_PAYMENT_TEXT = "chase credit"

# Bank line type of a transfer between own accounts.
BANK_TRANSFER_TYPE = "TRANSFER"

# Account label given to every bank line.
BANK_ACCOUNT_LABEL = "Schwab"

# Manual answer meaning "exclude the row" (stored as a NULL category).
EXCLUDE_ANSWER = "EXCLUDE"

# Memo notes written by categorization, appended after the existing memo.
NOTE_RULE_CARD = " Category updated via script from "
NOTE_ANSWER_CARD = " Category replaced by user via script from "
NOTE_RULE_BANK = " Category assigned automatically via script"
NOTE_ANSWER_BANK = " Category assigned by user via script"

# Memo notes written by user recategorization.
NOTE_RECATEGORIZED = ". Recategorized by user from "
NOTE_SET_NULL = ". Set to NULL by user from "

# How a missing old category is written inside a memo note.
NONE_TEXT = "None"

# Label of a goal target that is not a category.
CUSTOM_GOAL_LABEL = "Custom Goal"

# Yearly growth rates used to project Savings and Investment contributions.
GROWTH_RATES = {"Savings": 0.03, "Investment": 0.08}

# Length of the projection, in months (ten years).
PROJECTION_MONTHS = 120

# Report period used when a caller names none: December 2024.
DEFAULT_PERIOD = "2024-12"

# Allocation clock used when a caller names none.
DEFAULT_TODAY = "2025-01-01"
