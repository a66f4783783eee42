"""Domain constants shared by the readers, operators and queries."""

# City kept by the loader, in composed (NFC) form, compared byte for byte.
SAO_PAULO = "São Paulo"
# Region label of that city in the street option list.
SAO_PAULO_REGION = "São Paulo, BR"
# Severity levels counted as congestion.
SEVERE_LEVELS = (3, 4, 5)
