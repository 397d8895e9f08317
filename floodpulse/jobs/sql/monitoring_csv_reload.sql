SELECT * REPLACE (
    $present(no_municipio) AS no_municipio,
    $present(no_estabelecimento) AS no_estabelecimento,
    $present(diagnostico_predominante) AS diagnostico_predominante,
    $present(doenca_hidrica_predominante) AS doenca_hidrica_predominante,
    $present(procedimento_ap_predominante) AS procedimento_ap_predominante,
    $present(tp_unid) AS tp_unid,
    $present(tpgestao) AS tpgestao,
    $present(cod_cep) AS cod_cep,
    $present(latitude) AS latitude,
    $present(longitude) AS longitude
)
FROM $build_monitoring
