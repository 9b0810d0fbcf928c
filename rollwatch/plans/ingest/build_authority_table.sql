SELECT ssa_num, "42_usc_num", excl_description, excltype FROM authorities
