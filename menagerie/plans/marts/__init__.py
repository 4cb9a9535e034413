"""The four data marts and the reports built on them."""
