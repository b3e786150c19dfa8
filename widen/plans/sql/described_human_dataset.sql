-- Described human dataset: genes x constraint rows, synonyms by accession, display columns.
SELECT hg.ensembl_gene_acc_id AS hg_ensembl_gene_acc_id, hg.hgnc_acc_id AS hg_hgnc_acc_id, hg.name AS hg_name,
  hg.symbol AS hg_symbol,
  COALESCE((SELECT list_sort(list_distinct(list(s.synonym))) FROM human_gene_synonym s
            WHERE s.hgnc_acc_id = hg.hgnc_acc_id AND s.synonym IS NOT NULL), []::VARCHAR[]) AS hgs_synonyms,
  g.oe_lof AS gnp_oe_lof, g.oe_lof_lower AS gnp_oe_lof_lower, g.oe_lof_upper AS gnp_oe_lof_upper,
  g.oe_mis AS gnp_oe_mis, g.oe_mis_lower AS gnp_oe_mis_lower, g.oe_mis_upper AS gnp_oe_mis_upper,
  g.oe_syn AS gnp_oe_syn, g.oe_syn_lower AS gnp_oe_syn_lower, g.oe_syn_upper AS gnp_oe_syn_upper, g.pli AS gnp_pli
FROM human_gene hg LEFT JOIN gnomad_plof g ON g.human_gene_id = hg.id
