"""Codes that identify input series, creditors and instruments."""


def _split_codes(text: str) -> tuple[str, ...]:
    return tuple(text.split())


# Annual series reported by every entity, grouped by topic: output and exchange rates, government
# accounts, balance of payments, external debt, locally issued debt, and memo items.
SERIES_CODES = _split_codes("""
    NGDPD NGDP_R DSA_NFIG_R DSA_NFIP_R DSA_NFIG_R_GDP_T_1 DSA_NFIP_R_GDP_T_1 W111NGDP_D ENDE ENDA

    GRG GRGG GE PBA PBAF GCFP G_CL GCDRNM G_DCF PV_CL G_DCL

    BCA BX BM Com_fuel_ex Com_nfuel_ex Com_fuel_im Com_nfuel_im BIT BITG BFD BE BITOW BFRA_CD

    PPG_X_MLT PPG_X_ST X_PPG_INT X_PPG_AMT EXT_ARREARS P_X_MLT P_X_ST X_P_INT X_P_AMT OLD_TOTAL_P

    D_dom_lc D_dom_lc_st DS_dom_lc DS_p_dom_lc
    D_dom_fc D_dom_fc_st DS_dom_fc DS_p_dom_fc
    D_dom_nr_lc D_dom_nr_lc_st DS_dom_nr_lc DS_p_dom_nr_lc
    D_dom_nr_fc D_dom_nr_fc_st DS_dom_nr_fc DS_p_dom_nr_fc

    NGDP_RPCH RES
""")

# Exchange rates in local currency per dollar: period average and end of period.
FX_CODES = ("ENDA", "ENDE")

# Locally issued debt by holder (nr: non-residents) and currency (lc: local, fc: foreign).
LOCAL_DEBT_KINDS = ("dom_lc", "dom_fc", "dom_nr_lc", "dom_nr_fc")

# External lenders: multilateral, other multilateral, club and non-club bilateral, commercial. Each
# has a creditor code for existing debt and one instrument code for new borrowing.
LENDERS = _split_codes("""
    IMF IDA1 IDA2 MULTI1 MULTI2 MULTI3
    OTH_MULTI1 OTH_MULTI2 OTH_MULTI3
    PC1 PC2 PC3 PC4 PC5
    NPC1 NPC2 NPC3 NPC4 NPC5
    COM1 COM2 COM3 COM4 COM5
""")
CREDITORS = tuple(f"OLD_{lender}" for lender in LENDERS)
CREDITOR_CLASSES = (
    "multilateral",
    "other_multilateral",
    "club",
    "non_club",
    "commercial",
)

# Locally issued instruments: central bank credit, treasury bills, and bonds by years to maturity.
LOCAL_INSTRUMENTS = _split_codes("""
    New_dom_cb
    New_dom_tbill_lc New_dom_nr_tbill_lc New_dom_tbill_fc New_dom_nr_tbill_fc
    New_dom_1_3_lc New_dom_nr_1_3_lc New_dom_1_3_fc New_dom_nr_1_3_fc
    New_dom_4_7_lc New_dom_nr_4_7_lc New_dom_4_7_fc New_dom_nr_4_7_fc
    New_dom_7_lc New_dom_nr_7_lc New_dom_7_fc New_dom_nr_7_fc
""")
INSTRUMENTS = (*(f"NEW_{lender}" for lender in LENDERS), *LOCAL_INSTRUMENTS)

# The instrument whose interest rate applies to residual financing.
RESIDUAL_BILL = "New_dom_tbill_lc"

# Creditor hierarchy for new borrowing. Groups ending in _st are short term.
SUB_GROUPS = ("NEW_MAIN_MULTI", "NEW_OTH_MULTI", "NEW_PC", "NEW_NPC")
EXTERNAL_GROUPS = ("NEW_MULTI", "NEW_OB", "NEW_COM")
LOCAL_GROUPS = tuple(
    f"New_{kind}{term}" for kind in LOCAL_DEBT_KINDS for term in ("", "_st")
)
