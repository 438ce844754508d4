SELECT entity_id, fiscal_year, NGDPD, BX, GRG FROM panel WHERE fiscal_year >= projection_year - 1
