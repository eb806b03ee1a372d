"""Vocabularies and variant rules of the registry.

The maps below are the domain's fixed word lists.  Each is written as
``source value -> canonical value`` in the order the exchange documents use.
Two cleaning variants exist: the profile refresh (``PROFILE``) and the
shareholder staging refresh (``STAGING``); they differ in the rules of
:class:`Rules`.
"""

from __future__ import annotations

# Subsector label -> subsector id, as the exchange numbers them.
SUB_SECTOR_IDS = {
    "Transportation Infrastructure": 28,
    "Food & Beverage": 2,
    "Holding & Investment Companies": 21,
    "Leisure Goods": 12,
    "Software & IT Services": 30,
    "Basic Materials": 8,
    "Automobiles & Components": 10,
    "Retailing": 14,
    "Investment Service": 22,
    "Consumer Services": 11,
    "Media & Entertainment": 13,
    "Telecommunication": 6,
    "Technology Hardware & Equipment": 31,
    "Banks": 19,
    "Pharmaceuticals & Health Care Research": 24,
    "Household Goods": 1,
    "Tobacco": 3,
    "Insurance": 4,
    "Industrial Goods": 5,
    "Properties & Real Estate": 7,
    "Apparel & Luxury Goods": 9,
    "Food & Staples Retailing": 15,
    "Nondurable Household Products": 16,
    "Alternative Energy": 17,
    "Oil, Gas & Coal": 18,
    "Financing Service": 20,
    "Healthcare Equipment & Providers": 23,
    "Multi-sector Holdings": 26,
    "Heavy Constructions & Civil Engineering": 27,
    "Industrial Services": 25,
    "Utilities": 29,
    "Logistics & Deliveries": 32,
    "Transportation": 33,
}

# Director positions (after title-casing) -> canonical English position.
DIRECTOR_POSITIONS = {
    "Vice President": "Vice President Director",
    "Vice Presiden Director": "Vice President Director",
    "Presiden Direktur": "President Director",
    "Wakil Presiden Direktur": "Vice President Director",
    "Direktur": "Director",
    "Direktur Utama": "President Director",
    "Wakil Direktur Utama": "Vice President Director",
    "": "Director",
}

# Commissioner positions (after title-casing) -> canonical English position.
COMMISSIONER_POSITIONS = {
    "President Commisioner": "President Commissioner",
    "Vice President Commisioner": "Vice President Commissioner",
    "Presiden Komisaris": "President Commissioner",
    "Komisaris": "Commissioner",
    "Wakil Komisaris Utama": "Vice President Commissioner",
    "Komisaris Utama": "President Commissioner",
    "Wakil Presiden Komisaris": "Vice President Commissioner",
    "": "Commissioner",
}

# Audit-committee positions (after title-casing) -> canonical English position.
AUDIT_POSITIONS = {
    "Ketua": "Head of Audit Committee",
    "Anggota": "Member of Audit Committee",
    "Ketua Komite Audit": "Head of Audit Committee",
    "Anggota Komite Audit": "Member of Audit Committee",
    "Head": "Head of Audit Committee",
    "Member": "Member of Audit Committee",
    "": "Audit Committee",
}

# Holder names of the profile refresh -> canonical holder name (None drops the name).
PROFILE_HOLDER_NAMES = {
    "Saham Treasury": "Treasury Stock",
    "Pengendali Saham": "Controlling Shareholder",
    "Non Pengendali Saham": "Non Controlling Shareholder",
    "Masyarakat Warkat": "Public (Scrip)",
    "Masyarakat Non Warkat": "Public (Scripless)",
    "Masyarakat": "Public",
    "MASYARAKAT": "Public",
    "Publik": "Public",
    "PUBLIK": "Public",
    "Masyarakat Lainnya": "Other Public",
    "Negara Republik Indonesia": "Republic of Indonesia",
    "NEGARA REPUBLIK INDONESIA": "Republic of Indonesia",
    "Kejaksaan Agung": "Attorney General",
    "KEJAKSAAN AGUNG": "Attorney General",
    "Direksi": "Director",
    "AFILIASI PENGENDALI": "Controlling Affiliate",
    "Pihak Afiliasi ": "Affiliate Parties",
    "Pihak Afilasi": "Affiliate Parties",
    "0": None,
    "-": None,
    "": None,
}

# Holder names of the staging refresh -> canonical holder name (None drops the name).
STAGING_HOLDER_NAMES = {
    "Saham Treasury": "Treasury Stock",
    "Pengendali Saham": "Controlling Shareholder",
    "Non Pengendali Saham": "Non Controlling Shareholder",
    "Masyarakat Lainnya (Lx International ( Spore) Pte, Ltd": "Public (Foreign)",
    "Masyarakat Pemodal Asing": "Public (Foreign)",
    "Masyarakat Pemodal Nasional": "Public",
    "Masyarakat Warkat": "Public",
    "Masyarakat Non Warkat": "Public",
    "Masyarakat Umum": "Public",
    "Masyarakat Dengan Kepemilikan Masing-Masing Kurang Dari 5 Persen": "Public",
    "Masyarakat (Masing-Masing)": "Public",
    "Masyarakat (Publik)": "Public",
    "Masyarakat Dibawah 5 %": "Public",
    "Masyarakat": "Public",
    "MASYARAKAT": "Public",
    "Publik": "Public",
    "PUBLIK": "Public",
    "Masyarakat Lainnya": "Other Public",
    "Negara Republik Indonesia": "Republic of Indonesia",
    "NEGARA REPUBLIK INDONESIA": "Republic of Indonesia",
    "Pemerintah Negara Republik Indonesia": "Republic of Indonesia",
    "Pemerintah Ri": "Republic of Indonesia",
    "Kejaksaan Agung": "Attorney General",
    "KEJAKSAAN AGUNG": "Attorney General",
    "Biro klasifikasi indonesia, pt.": "Pt Biro Klasifikasi Indonesia",
    "Pt Biro Klasifikasi Indonesia Persero Tbk": "Pt Biro Klasifikasi Indonesia",
    "Direksi": "Director",
    "AFILIASI PENGENDALI": "Controlling Affiliate",
    "Pihak Afiliasi ": "Affiliate Parties",
    "Pihak Afilasi": "Affiliate Parties",
    "Pt. Asabri (Persero)": "Pt Asabri (Persero)",
    "Asabri (Persero),Pt": "Pt Asabri (Persero)",
    "Pt Asabri (Persero) Dapen Polri": "Pt Asabri (Persero)",
    "Pt Asabri": "Pt Asabri (Persero)",
    "Pt Asabri - Dapen": "Pt Asabri (Persero)",
    "Pt Asabri (Persero) - Dapen Tni": "Pt Asabri (Persero)",
    "Pt Danantara Asset Management (Persero)": "Pt Danantara Asset Management",
    "Pt Danantara Aset Manajemen (Persero)": "Pt Danantara Asset Management",
    "0": None,
    "-": None,
    "": None,
}

# Holder categories -> canonical holder type.
HOLDER_TYPES = {
    "Direksi": "Director",
    "Commisioner": "Commissioner",
    "Komisaris": "Commissioner",
    "Kurang dari 5%": "Less Than 5%",
    "Lebih dari 5%": "More Than 5%",
    "Saham Pengendali": "Controlling Share",
    "Saham Non Pengendali": "Non Controlling Share",
    "Masyarakat Warkat": "Scrip Public Share",
    "Masyarakat Non Warkat": "Scripless Public Share",
    "": "-",
}

# Raw holder names that always denote the public in the payloads.
PUBLIC_HOLDER_NAMES = (
    "Masyarakat",
    "MASYARAKAT",
    "Publik",
    "PUBLIK",
    "Masyarakat Warkat",
    "Masyarakat Non Warkat",
    "Masyarakat Lainnya",
)

# Subsidiary operating status (lower-cased) -> canonical status.
OPERATING_STATUS = {
    "beroperasi": "Operating",
    "aktif": "Operating",
    "ya": "Operating",
    "sudah beroperasi": "Operating",
    "belum beroperasi": "Not Yet Operating",
    "belum belum beroperasi": "Not Yet Operating",
    "tidak beroperasi": "Non-Operating",
    "tahap pengembangan": "Development Stage",
    "pra-operasi": "Pre-Operating",
}

# Subsidiary unit labels (lower-cased) -> canonical unit label.
UNIT_LABELS = {
    "jutaan": "Millions",
    "ribuan": "Thousands",
    "satuan": "Units",
    "penuh": "Full",
}

# Subsidiary unit words (lower-cased) -> multiplier of the stated asset value.
UNIT_MULTIPLIERS = {
    "thousands": 1e3,
    "millions": 1e6,
    "billions": 1e9,
    "trillions": 1e12,
    "ribuan": 1e3,
    "jutaan": 1e6,
    "miliaran": 1e9,
    "triliunan": 1e12,
    "full": 1.0,
}

# Legal forms removed from company names before matching, per variant.
PROFILE_LEGAL_FORMS = ("pt", "tbk", "persero", "cv")
STAGING_LEGAL_FORMS = ("pt", "tbk", "persero")

EXCHANGE_SUFFIX = ".JK"
MIN_FEED_SYMBOLS = 800
FUZZY_THRESHOLD = 90
RENAME_THRESHOLD = 70
