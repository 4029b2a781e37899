SELECT bucket, load_mw, strain_ratio, strain_level FROM ({fct_grid_strain})
