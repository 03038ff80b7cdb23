SELECT * FROM build_panel
