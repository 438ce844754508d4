SELECT entity_id, fiscal_year,
    Com_fuel_ex / nullif(BX, 0) AS fuel_export_share,
    Com_nfuel_ex / nullif(BX, 0) AS nonfuel_export_share,
    Com_fuel_im / nullif(BM, 0) AS fuel_import_share,
    Com_nfuel_im / nullif(BM, 0) AS nonfuel_import_share,
    Com_fuel_im / nullif(BX, 0) AS fuel_imports_to_exports,
    Com_nfuel_im / nullif(BX, 0) AS nonfuel_imports_to_exports
FROM panel
