SELECT o.category AS o_category, o.is_max_human_to_mouse AS o_is_max_human_to_mouse, o.is_max_mouse_to_human AS o_is_max_mouse_to_human, o.support AS o_support, o.support_count AS o_support_count, f.bin AS f_bin, f.bin_code AS f_bin_code,
       o.mouse_gene_id AS o_mouse_gene_id
FROM ortholog o LEFT JOIN fusil f ON f.mouse_gene_id = o.mouse_gene_id
